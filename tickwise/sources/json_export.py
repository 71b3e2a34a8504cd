"""Export result rows as JSON lines with ISO dates and explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per line; dates as YYYY-MM-DD; null fields written as null, never dropped."""
    (df.write.mode("overwrite")
     .option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd")
     .json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").json(path)
