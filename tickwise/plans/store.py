"""The tables that a refresh keeps up to date: bars, stored analytics, stored events.

Each table lives in its own folder and changes in one step (``versions``). Tables
keyed by symbol are split by a hash bucket of the symbol, so replacing some
symbols rewrites only their buckets, while one directory per symbol would leave
millions of tiny files.

Symbols are always read back with the table's schema, so ``0104729`` keeps its
leading zero.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickwise.operators import bars as B
from tickwise.operators.indicators import price_analytics
from tickwise.plans.versions import BUCKET, Parts, VersionedTable, buckets_of, joined, with_bucket
from tickwise.schemas import ANALYTICS, ANALYTICS_COLUMNS, BARS, EVENTS
from tickwise.session import checkpoint_root

BAR_STATE = T.StructType([
    *BARS.fields,
    T.StructField("load_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("conflict", T.BooleanType(), True),
])


class InvalidKeys(ValueError):
    """Rows with a null or repeated key were about to be written."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath.suffix("/_SUCCESS")) or fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A plain Parquet folder; no rows while it does not exist."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def fingerprints(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: row count and the sums of both halves of the row hashes, an order-free summary of its rows."""
    hashed = df.select(*keys, F.xxhash64(*[F.col(c) for c in df.columns if c != BUCKET]).alias("h"))
    return hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright("h", 32)).alias("high"),
                                     F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"))


def changed(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose rows differ or that only one side has."""
    same = F.lit(True)
    for c in ("rows", "high", "low"):
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    return fingerprints(new, keys).alias("n").join(fingerprints(old, keys).alias("o"), keys, "full").where(~same).select(*keys)


def check_keys(rows: DataFrame, keys=("symbol", "date")) -> None:
    """Refuse null keys and repeated keys before anything is written."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if not rows.where(null_key).isEmpty():
        raise InvalidKeys(f"null {'/'.join(keys)} in rows to write")
    if not rows.groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        raise InvalidKeys(f"repeated ({', '.join(keys)}) in rows to write")


EVENT_STATE = T.StructType([*EVENTS.fields, T.StructField("recorded_at", T.TimestampType(), True)])


class Store:
    """The refreshable tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self._tables: dict[str, VersionedTable] = {}
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def versioned(self, name: str, schema: T.StructType, bucketed: bool = True) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, self.path(name), schema, bucketed)
        return self._tables[name]

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        return self.versioned(name, schema).read().drop(BUCKET)

    def replace_symbol_rows(self, name: str, schema: T.StructType, symbols: DataFrame,
                            rows: DataFrame, gathered: bool = False) -> None:
        """In table ``name``, swap every row of ``symbols`` for ``rows`` of those symbols.

        Only the buckets holding those symbols are rewritten. The symbols, a short text
        each, go to every task, so neither old nor new rows are shuffled to be chosen.
        ``gathered`` rows come in ranges of the bucket already.
        """
        table = self.versioned(name, schema)
        chosen = F.broadcast(symbols.select("symbol").distinct())
        fresh = with_bucket(rows.join(chosen, "symbol", "left_semi").select(schema.fieldNames()), self.buckets)
        self._swap(table, symbols, table.write(fresh, gathered))

    def _swap(self, table: VersionedTable, symbols: DataFrame, fresh: Parts) -> None:
        """Swap every row of ``symbols`` for what has been written for them.

        The rows that stay are read bucket by bucket, so they are written as they come.
        """
        targets = with_bucket(symbols.select("symbol").distinct(), self.buckets)
        touched = buckets_of(targets)
        keep = table.read_buckets(touched).join(F.broadcast(targets.select("symbol")), "symbol", "left_anti")
        table.exchange(touched, joined(table.write(keep, gathered=True), fresh))

    def upsert_rows(self, name: str, schema: T.StructType, rows: DataFrame, keys: list[str]) -> None:
        """In table ``name``, replace rows whose ``keys`` appear in ``rows`` and add new ones."""
        table = self.versioned(name, schema)
        fresh = with_bucket(rows.select(schema.fieldNames()), self.buckets)
        touched = buckets_of(fresh)
        keep = table.read_buckets(touched).join(fresh.select(keys), keys, "left_anti").select(fresh.columns)
        table.replace_buckets(touched, keep.unionByName(fresh))

    # Bars.

    def bar_state(self) -> DataFrame:
        return self.versioned("bars", BAR_STATE).read()

    def bars(self) -> DataFrame:
        """The visible bar table: one row per (symbol, date)."""
        return self.bar_state().where(~F.col("conflict")).drop("conflict", BUCKET)

    def bars_of(self, symbols: DataFrame) -> DataFrame:
        """The visible bars of some symbols, chosen where they are read."""
        return self.bars().join(F.broadcast(symbols.select("symbol")), "symbol", "left_semi")

    def upsert_bars(self, rows: DataFrame, changed_symbols: bool = False):
        """Merge staged rows into the bar table, the latest fetch winning per key.

        The staged rows are merged among themselves and saved first, so they are
        read once. Then only buckets they touch are merged again, and only those
        whose content changes join the table, so running the same input again
        changes nothing. Returns the number of changed buckets, or with
        ``changed_symbols`` a frame of the symbols whose stored rows changed, for
        views recomputed per symbol.
        """
        table = self.versioned("bars", BAR_STATE)
        incoming = self._write_merged(with_bucket(rows, self.buckets))
        old = table.read_buckets(incoming)
        written = incoming
        if any(b in incoming for b in table.parts()):
            written = self._write_merged(old.unionByName(table.read(incoming)))
            table.discard([p for folders in incoming.values() for p in folders])
        new = table.read(written)
        differing = changed(new, old, [BUCKET, "symbol"]).checkpoint() if changed_symbols else changed(new, old, [BUCKET])
        ids = buckets_of(differing)
        table.discard([p for b, folders in written.items() if int(b) not in ids for p in folders])
        if ids:
            table.exchange(ids, written)
        return differing.select("symbol") if changed_symbols else len(ids)

    def _write_merged(self, rows: DataFrame) -> Parts:
        """Merge downloads and save the bars beside the table.

        Rows are sorted out by bucket, symbol and date once. That serves both the
        merge and the files, and spreads a much polled symbol over its dates.
        """
        keys = (BUCKET, "symbol", "date")
        merged = B.merge_downloads(rows.repartitionByRange(*keys), keep_conflicts=True, keys=keys)
        return self.versioned("bars", BAR_STATE).write(merged, gathered=True)

    def merged_bars(self, rows: DataFrame) -> tuple[DataFrame, Parts]:
        """Staged rows merged and saved beside the table, for :meth:`swap_bars`."""
        parts = self._write_merged(with_bucket(rows, self.buckets))
        return self.versioned("bars", BAR_STATE).read(parts), parts

    def swap_bars(self, symbols: DataFrame, parts: Parts) -> None:
        """Make the bars of ``symbols`` what :meth:`merged_bars` saved, all of it theirs."""
        self._swap(self.versioned("bars", BAR_STATE), symbols, parts)

    def _checked(self, rows: DataFrame) -> tuple[DataFrame, Parts]:
        """New bars saved beside the table, so they are read once; null and repeated keys are refused."""
        table = self.versioned("bars", BAR_STATE)
        parts = table.write(with_bucket(rows.withColumn("conflict", F.lit(False)), self.buckets))
        saved = table.read(parts)
        try:
            check_keys(saved)
        except InvalidKeys:
            table.discard([p for folders in parts.values() for p in folders])
            raise
        return saved, parts

    def replace_symbols(self, rows: DataFrame) -> None:
        """Swap each given symbol's whole history for ``rows``; other symbols keep theirs."""
        fresh, parts = self._checked(rows)
        self.replace_symbol_rows("bars", BAR_STATE, fresh, fresh.drop(BUCKET))
        self.versioned("bars", BAR_STATE).discard([p for folders in parts.values() for p in folders])

    def delete_symbols(self, symbols: DataFrame) -> None:
        """Remove every bar of the given symbols; a deletion of no rows changes nothing."""
        held = self.bar_state().join(symbols.select("symbol"), "symbol", "left_semi").select("symbol").distinct()
        if not held.isEmpty():
            self.replace_symbol_rows("bars", BAR_STATE, held, self.bar_state().limit(0))

    def append_bars(self, rows: DataFrame) -> DataFrame:
        """Append rows whose key is not stored yet; never replace stored rows.

        Null keys and keys repeated within ``rows`` are refused before writing.
        Buckets that hold no rows yet take the checked files as they are. Returns
        the number of rows appended per symbol.
        """
        for c, typ in (("load_id", T.LongType()), ("fetched_at", T.TimestampType())):
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(typ))
        table = self.versioned("bars", BAR_STATE)
        parts, held = self._checked(rows)[1], table.parts()
        met = {b: folders for b, folders in parts.items() if b in held}
        new = {b: folders for b, folders in parts.items() if b not in held}
        if met:
            stored_keys = table.read_buckets(met).select("symbol", "date")
            new |= table.write(table.read(met).join(stored_keys, ["symbol", "date"], "left_anti"))
        added = table.attach(new)
        table.discard([p for folders in met.values() for p in folders])
        return added.groupBy("symbol").count().withColumnRenamed("count", "rows_loaded")

    # Stored analytics.

    def analytics(self) -> DataFrame:
        return self.table("analytics", ANALYTICS)

    def append_new_analytics(self, live: DataFrame) -> DataFrame:
        """Insert live rows whose (symbol, date) is not stored; stored rows never change."""
        table, new = self.versioned("analytics", ANALYTICS), live.select(*ANALYTICS_COLUMNS)
        if table.parts():
            new = new.join(self.analytics().select("symbol", "date"), ["symbol", "date"], "left_anti").select(*ANALYTICS_COLUMNS)
        return table.append(with_bucket(new, self.buckets)).drop(BUCKET)

    def append_analytics_of(self, bars: DataFrame) -> DataFrame:
        """Insert the statistics of bars whose (symbol, date) is not stored; stored rows never change.

        Keys are compared before there are statistics, which are then worked out in
        ranges of the bucket, so no finished row is shuffled.
        """
        table = self.versioned("analytics", ANALYTICS)
        bars, only = with_bucket(bars.select("symbol", "date", "adj_close"), self.buckets), None
        if table.parts():
            stored = self.analytics().select("symbol", "date").distinct().withColumn("_stored", F.lit(True))
            bars, only = bars.join(stored, ["symbol", "date"], "left").withColumn("_new", F.col("_stored").isNull()), "_new"
        return table.attach(table.write(price_analytics(bars, within=(BUCKET,), only=only), gathered=True)).drop(BUCKET)

    def rebuild_analytics_of(self, bars: DataFrame) -> None:
        """Empty the stored analytics table and fill it with the statistics of ``bars``."""
        table = self.versioned("analytics", ANALYTICS)
        table.point_to(table.write(price_analytics(with_bucket(bars, self.buckets), within=(BUCKET,)), gathered=True))

    def rebuild_analytics(self, live: DataFrame) -> None:
        """Empty the stored analytics table and fill it again."""
        rows = with_bucket(live.select(*ANALYTICS_COLUMNS), self.buckets)
        self.versioned("analytics", ANALYTICS).overwrite(rows)

    def replace_analytics_of(self, symbols: DataFrame) -> None:
        """Replace the stored statistics of ``symbols`` as a whole with those of their stored bars."""
        live = price_analytics(with_bucket(self.bars_of(symbols), self.buckets), within=(BUCKET,))
        self.replace_symbol_rows("analytics", ANALYTICS, symbols, live, gathered=True)

    # Stored events.

    def _events(self) -> VersionedTable:
        return self.versioned("events", EVENT_STATE, bucketed=False)

    def events(self) -> DataFrame:
        return self._events().read()

    def seed_events(self, stored_events: DataFrame) -> None:
        """Start the events table from existing stored events (insert-only from then on)."""
        self._events().overwrite(stored_events)

    def append_new_events(self, crosses: DataFrame, recorded_at=None) -> DataFrame:
        """Store crosses whose (symbol, date) is not stored; the first stored event wins forever."""
        stamp = F.current_timestamp() if recorded_at is None else F.lit(recorded_at)
        stored_keys = self.events().select("symbol", "date")
        new = (crosses.join(stored_keys, ["symbol", "date"], "left_anti")
               .withColumn("recorded_at", stamp.cast("timestamp")))
        return self._events().append(new).drop("recorded_at")

    def register(self) -> None:
        """Make the tables scannable by name from SQL."""
        self.bars().createOrReplaceTempView("bars")
        self.analytics().createOrReplaceTempView("stored_analytics")
        self.events().createOrReplaceTempView("stored_events_table")


def load_staged_csv(store: Store, path: str) -> DataFrame:
    """Load staged CSV files into the bar table: positional read, checks, then append.

    Files whose header differs and rows with a null or repeated key go to the
    quarantine folders of the store; the rest are appended without replacing
    stored rows. Returns the rows loaded per symbol.
    """
    from tickwise.sources import csv_stage
    rows, rejected_files = csv_stage.read_staged_files(store.spark, path)
    ok, bad = csv_stage.split_loadable(rows)
    rejected_files.write.mode("append").parquet(store.path("quarantine/csv_files"))
    bad.write.mode("append").parquet(store.path("quarantine/csv_rows"))
    return store.append_bars(ok)
