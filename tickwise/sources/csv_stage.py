"""Stage bars as CSV files and load staged CSV files back by position.

The staged layout is one folder per symbol, each file with one header line
and the ten stored columns in the fixed order (date, low, open, high, close,
volume, adj_close, split_coefficient, dividend_amount, symbol). Loading reads
by position against that schema and rejects files whose header differs,
instead of trusting Spark's header handling, which would silently swap
reordered columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tickwise.schemas import BAR_COLUMNS, CSV_BARS, CSV_COLUMNS

DIR_COLUMN = "symbol_dir"
# Symbols are kept verbatim, surrounding spaces included.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """One CSV folder per symbol (``symbol_dir=<symbol>``), header line first, fixed column order."""
    staged = bars.select(*CSV_COLUMNS, F.col("symbol").alias(DIR_COLUMN))
    (staged.repartition(DIR_COLUMN).write.mode("overwrite")
     .option("header", True).option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
     .options(**KEEP_SPACES).partitionBy(DIR_COLUMN).csv(path))


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Staged files read back with the fixed schema (symbols stay text, e.g. '0104729')."""
    schema = T.StructType([*CSV_BARS.fields, T.StructField(DIR_COLUMN, T.StringType(), True)])
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").options(**KEEP_SPACES).csv(path).drop(DIR_COLUMN).select(*BAR_COLUMNS))


def read_staged_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Positional read of staged CSV files: (rows of files with the expected header, rejected files).

    Every line is read as text fields together with its file name; a file is
    accepted when it holds the expected header line and no further field in it. Values that do not parse
    become null and are caught by the row checks. The list of accepted files goes to
    every task: it is no longer than the listing the scan starts from, and the rows
    then stay where they are read.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in (*CSV_COLUMNS, "_surplus")])
    raw = (spark.read.schema(text_schema).option("header", False).option("mode", "PERMISSIVE")
           .option("recursiveFileLookup", True).options(**KEEP_SPACES).csv(path)
           .withColumn("_file", F.input_file_name()))
    is_header = F.col("_surplus").isNull()
    for c in CSV_COLUMNS:
        is_header = is_header & (F.coalesce(F.col(c), F.lit("")) == c)
    files = raw.select("_file", is_header.alias("_h")).groupBy("_file").agg(F.max("_h").alias("_ok"))
    good = files.where(F.col("_ok")).select("_file")
    rejected_files = files.where(~F.col("_ok")).select(F.col("_file").alias("file"))
    typed = (raw.join(F.broadcast(good), "_file", "left_semi").where(~is_header)
             .select(F.try_to_date("date", "yyyy-MM-dd").alias("date"),
                     *[F.col(c).try_cast(T.DoubleType()).alias(c) for c in CSV_COLUMNS[1:-1]],
                     F.col("symbol"), "_file"))
    return typed, rejected_files


def split_loadable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to load, rejected rows with a reason): null date, null symbol, repeated key.

    Of several rows for one (symbol, date) the first by file and values loads;
    the others are rejected as duplicates.
    """
    order = Window.partitionBy("symbol", "date").orderBy(
        "_file", *[F.col(c).asc_nulls_first() for c in CSV_COLUMNS[1:-1]])
    ranked = rows.withColumn("_n", F.when(F.col("symbol").isNotNull() & F.col("date").isNotNull(),
                                          F.row_number().over(order)))
    reason = (F.when(F.col("date").isNull(), F.lit("null_date"))
              .when(F.col("symbol").isNull(), F.lit("null_symbol"))
              .when(F.col("_n") > 1, F.lit("duplicate_key")))
    tagged = ranked.withColumn("reason", reason)
    ok = tagged.where(F.col("reason").isNull()).select(*BAR_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*BAR_COLUMNS, F.col("_file").alias("file"), "reason")
    return ok, bad
