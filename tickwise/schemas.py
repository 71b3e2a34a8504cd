"""Fixed schemas of the tables the jobs read and write.

Tables are always read with an explicit schema: inference would turn a symbol
such as ``0104729`` into a number and lose its leading zero.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight numeric columns of a daily bar, in the stored column order
# (low comes before open, as in the warehouse schema).
PRICE_COLUMNS = ["low", "open", "high", "close", "volume", "adj_close",
                 "split_coefficient", "dividend_amount"]

# Column order of staged CSV files: date, the eight numbers, then the symbol.
CSV_COLUMNS = ["date", *PRICE_COLUMNS, "symbol"]
# Column order of bar tables and of every result that returns bars.
BAR_COLUMNS = ["date", "symbol", *PRICE_COLUMNS]

CSV_BARS = T.StructType(
    [T.StructField("date", T.DateType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in PRICE_COLUMNS]
    + [T.StructField("symbol", T.StringType(), True)]
)

BARS = T.StructType([CSV_BARS["date"], CSV_BARS["symbol"],
                     *[CSV_BARS[c] for c in PRICE_COLUMNS]])

FEED_BARS = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    *CSV_BARS.fields,
])

FEED_PAYLOADS = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("output_size", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
])

LOAD_MANIFEST = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("output_size", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("rows_reported", T.IntegerType(), True),
    T.StructField("error_text", T.StringType(), True),
])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("full_refresh", T.BooleanType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("triggered_by", T.StringType(), True),
])

TRACKED_SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("asset_class", T.StringType(), True),
    T.StructField("exchange", T.StringType(), True),
    T.StructField("added_at", T.TimestampType(), True),
    T.StructField("removed_at", T.TimestampType(), True),
    T.StructField("note", T.StringType(), True),
])

STORED_EVENTS = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("event", T.StringType(), True),
    T.StructField("recorded_at", T.TimestampType(), True),
])

# Merged bars: the stored columns plus the download each bar came from.
CURRENT_BARS = T.StructType([
    *BARS.fields,
    T.StructField("load_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

TABLE_SCHEMAS = {
    "feed_bars": FEED_BARS,
    "feed_payloads": FEED_PAYLOADS,
    "load_manifest": LOAD_MANIFEST,
    "refresh_runs": REFRESH_RUNS,
    "tracked_symbols": TRACKED_SYMBOLS,
    "stored_events": STORED_EVENTS,
}

# Horizons of the offsets and of the rolling frames. A frame "named" n spans
# n + 1 rows: the row itself and n neighbours.
OFFSETS = (1, 5, 10, 20)
FRAMES = (20, 50, 200)

# The 40 columns of the analytics table, in stored order.
ANALYTICS_COLUMNS = (
    ["date", "adj_close", "symbol", "sma_20", "std_20", "sma_50", "sma_200", "bb_perc_20"]
    + [f"adj_close_lag_{k}" for k in OFFSETS]
    + [f"adj_close_lead_{k}" for k in OFFSETS]
    + [f"{s}_lag_{n}" for n in FRAMES for s in ("min", "max", "mean", "std")]
    + [f"{s}_lead_{n}" for n in FRAMES for s in ("min", "max", "mean", "std")]
)

ANALYTICS = T.StructType(
    [T.StructField("date", T.DateType(), True),
     T.StructField("adj_close", T.DoubleType(), True),
     T.StructField("symbol", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in ANALYTICS_COLUMNS[3:]]
)

EVENTS = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("event", T.StringType(), True),
])

GOLDEN = "golden_cross"
DEATH = "death_cross"
