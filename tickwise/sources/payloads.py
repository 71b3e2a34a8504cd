"""Decode landed vendor payloads into bar rows.

A payload is the vendor's JSON text for one download: an object mapping
``YYYY-MM-DD`` to an object of numbered labels (``1. open`` ...). Refused calls
hold ``Error Message`` or ``Note`` instead, and some payloads are cut off.
Decoding is a per-row ``from_json`` plus ``explode``: no shuffle, and each
payload is parsed where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickwise.schemas import BAR_COLUMNS, PRICE_COLUMNS

# Vendor labels of the daily adjusted series and the column each fills.
VENDOR_LABELS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. adjusted close": "adj_close",
    "6. volume": "volume",
    "7. dividend amount": "dividend_amount",
    "8. split coefficient": "split_coefficient",
}
# Keys a refused or throttled call carries instead of dates.
REFUSAL_KEYS = ("Error Message", "Note")

DATE_KEY = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def _object(payload: Column) -> Column:
    """The payload as a map of top-level key to value text; null unless a JSON object."""
    return F.from_json(payload, _TEXT_MAP)


def _date_keys(obj: Column) -> Column:
    return F.filter(F.map_keys(obj), lambda k: k.rlike(DATE_KEY))


def parse_number(text: Column) -> Column:
    """Decimal text as a double; 'None', empty or anything non-numeric is null."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(T.DoubleType()))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload: load_id, symbol, output_size, outcome and n_dates.

    outcome is ``invalid`` (not JSON), ``refused`` (an error or note and no
    dates), ``ok`` (at least one date) or ``empty`` (valid JSON without either).
    """
    obj = _object(F.col("payload"))
    valid = F.try_parse_json(F.col("payload")).isNotNull() | obj.isNotNull()
    n_dates = F.coalesce(F.size(_date_keys(obj)), F.lit(0))
    refused = F.exists(F.map_keys(obj), lambda k: k.isin(*REFUSAL_KEYS))
    outcome = (F.when(~valid, F.lit("invalid"))
               .when(n_dates > 0, F.lit("ok"))
               .when(F.coalesce(refused, F.lit(False)), F.lit("refused"))
               .otherwise(F.lit("empty")))
    return payloads.select("load_id", "symbol", "output_size", outcome.alias("outcome"),
                           F.when(n_dates > 0, n_dates).otherwise(F.lit(0)).cast("int").alias("n_dates"))


def _entries(payloads: DataFrame, *columns: str) -> DataFrame:
    """One row per date key of each payload with a symbol: its text, its date (null if there is no such day) and fields."""
    entries = F.map_filter(_object(F.col("payload")), lambda k, v: k.rlike(DATE_KEY))
    exploded = (payloads.where(F.col("symbol").isNotNull())
                .select("load_id", "symbol", *columns, F.explode(entries).alias("entry", "_fields")))
    return exploded.withColumn("date", F.try_to_date("entry", "yyyy-MM-dd"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """What yields no bars, with the reason.

    Whole payloads are listed for a null symbol or an unusable text, single
    entries of usable ones for a day that does not exist; ``entry`` is their key.
    """
    audit = classify_payloads(payloads)
    reason = (F.when(F.col("symbol").isNull(), F.lit("null_symbol"))
              .when(F.col("outcome") != "ok", F.col("outcome")))
    whole = (audit.select("load_id", "symbol", "output_size", reason.alias("reason"), F.lit(None).cast("string").alias("entry"))
             .where(F.col("reason").isNotNull()))
    undated = _entries(payloads, "output_size").where(F.col("date").isNull())
    return whole.unionByName(undated.select("load_id", "symbol", "output_size", F.lit("impossible_date").alias("reason"), "entry"))


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Bar rows of every usable payload with a symbol, one per date key that names a real day.

    Columns: the bar columns, then load_id and fetched_at of the payload.
    """
    fields = F.from_json(F.col("_fields"), _TEXT_MAP)
    by_label = {col: parse_number(fields[label]) for label, col in VENDOR_LABELS.items()}
    return _entries(payloads, "fetched_at").where(F.col("date").isNotNull()).select(
        "date", "symbol", *[by_label[c].alias(c) for c in PRICE_COLUMNS], "load_id", "fetched_at",
    ).select(*BAR_COLUMNS, "load_id", "fetched_at")
