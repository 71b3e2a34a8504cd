"""Statistics over the frames of many symbols' price series at once, in NumPy inside Spark tasks.

The series lie one after another in one array, with as many empty rows between
them as the longest frame has neighbours. A shifted copy of the array then never
mixes two symbols, frames shrink at the series ends by themselves, and a forward
frame is the trailing frame of a later row.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F, types as T

#: Sums count prices in whole units, this many digits below a power of ten above the symbol's highest price.
DIGITS = 15
KINDS = ("min", "max", "mean", "std")
#: Rows worked on together, so that the arrays stay small.
ROWS = 20_000


def earlier(values: np.ndarray, k: int) -> np.ndarray:
    """Every value moved ``k`` rows down; the first ``k`` rows repeat the first value, which is an empty row's."""
    return values if not k else np.concatenate([np.full(k, values[0]), values[:-k]])


def later(values: np.ndarray, k: int) -> np.ndarray:
    """Every value moved ``k`` rows up."""
    return np.concatenate([values[k:], np.full(k, values[0])])


def extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of ``width`` rows, from two overlapping blocks of a power of two."""
    k = 1
    while 2 * k <= width:
        values, k = pick(values, earlier(values, k)), 2 * k
    return pick(values, earlier(values, width - k))


def units_per_price(highest: float) -> float:
    """The power of ten that turns a symbol's prices into whole numbers of up to ``DIGITS`` digits."""
    return float(f"1e{DIGITS - len(str(int(highest)))}")


def trailing_statistics(prices: np.ndarray, units: np.ndarray, n: int, kinds: Collection[str] = KINDS) -> dict[str, np.ndarray]:
    """min, max, mean and sample deviation of the known prices in the n + 1 rows up to each row; NaN where undefined.

    Sums are whole numbers, so frames of equal prices have equal means and a
    deviation of 0. Deviations are taken from the frame's own mean. Only
    ``kinds`` are worked out.
    """
    known = ~np.isnan(prices)
    amounts = np.rint(np.where(known, prices, 0) * units).astype(np.int64)
    # Differences of running sums are exact even where the running sums themselves wrap around.
    count, total = (s - earlier(s, n + 1) for s in (np.cumsum(known), np.cumsum(amounts)))
    some = np.maximum(count, 1)
    rest = np.fmod(total, some)
    whole, broken = (total - rest) // some, rest / some
    out = {}
    for kind, none, pick in (("min", np.inf, np.minimum), ("max", -np.inf, np.maximum)):
        if kind in kinds:
            out[kind] = np.where(count > 0, extreme(np.where(known, prices, none), n + 1, pick), np.nan)
    if "mean" in kinds:
        out["mean"] = np.where(count > 0, (whole + broken) / units, np.nan)
    if "std" in kinds:
        squares = np.zeros(len(prices))
        for k in range(n + 1):
            apart = (earlier(amounts, k) - whole) - broken
            squares += np.where(earlier(known, k), apart * apart, 0)
        out["std"] = np.where(count > 1, np.sqrt(squares / np.maximum(count - 1, 1)) / units, np.nan)
    return out


def statistics_of(prices: np.ndarray, lengths: np.ndarray, price: str, frames: tuple[int, ...],
                  offsets: tuple[int, ...], wanted: Collection[str]) -> dict[str, np.ndarray]:
    """The columns that :func:`series_statistics` adds, for series of ``lengths`` rows that follow one another.

    Kinds of statistics of which no column is ``wanted`` are left out.
    """
    gap = max(frames + offsets) + 1
    starts = np.cumsum(lengths) - lengths
    row = np.arange(len(prices)) - np.repeat(starts, lengths)
    at = np.arange(len(prices)) + np.repeat(gap * np.arange(1, len(lengths) + 1), lengths)
    spread, units = np.full(len(prices) + gap * (len(lengths) + 1), np.nan), np.ones(len(prices) + gap * (len(lengths) + 1))
    spread[at] = prices
    highest = np.fmax.reduceat(np.abs(prices), starts)
    scale = np.array([units_per_price(h) if np.isfinite(h) else 1.0 for h in highest])
    # A forward frame ends up to ``gap`` rows after its series, on the same scale.
    units[gap:] = np.repeat(scale, lengths + gap)
    out = {}
    for n in frames:
        kinds = [x for x in KINDS if {f"{x}_lag_{n}", f"{x}_lead_{n}"} & set(wanted)]
        for name, values in trailing_statistics(spread, units, n, kinds).items():
            out[f"{name}_lag_{n}"], out[f"{name}_lead_{n}"] = values[at], later(values, n)[at]
    for k in offsets:
        out[f"{price}_lag_{k}"], out[f"{price}_lead_{k}"] = earlier(spread, k)[at], later(spread, k)[at]
    return out | ({"_row": row + 1} if offsets else {})


def series_statistics(bars: T.StructType, price: str, frames: tuple[int, ...], offsets: tuple[int, ...],
                      wanted: Collection[str] | None = None, only: str | None = None) -> Callable:
    """A function of columns holding each symbol's bars as an array of structs, in any order.

    It returns the bars in date order with their statistics, and with ``offsets``
    also the prices so many rows away and the position ``_row``. ``wanted`` names
    those of the new columns to work out, by default all. ``only`` names a true or
    false column of the bars: the false ones count in the statistics of others, but
    are not returned.
    """
    names = [f"{x}_{way}_{n}" for way in ("lag", "lead") for n in frames for x in KINDS]
    names += [f"{price}_{way}_{k}" for way in ("lag", "lead") for k in offsets]
    added = [T.StructField(c, T.DoubleType()) for c in names] + [T.StructField("_row", T.IntegerType())] * bool(offsets)
    added = [f for f in added if wanted is None or f.name in wanted]

    def together(series: pa.ListArray) -> pa.ListArray:
        lengths = pc.list_value_length(series).to_numpy(zero_copy_only=False).astype(np.int64)
        rows = series.flatten()
        keys = pa.table({"series": np.repeat(np.arange(len(lengths)), lengths), "date": pc.struct_field(rows, "date")})
        rows = rows.take(pc.sort_indices(keys, sort_keys=[("series", "ascending"), ("date", "ascending")], null_placement="at_start"))
        prices = pc.struct_field(rows, price).to_numpy(zero_copy_only=False).astype(float)
        found = statistics_of(prices, lengths, price, frames, offsets, [f.name for f in added])
        if only is not None:
            chosen = pc.struct_field(rows, only)
            rows, mask = rows.filter(chosen), chosen.to_numpy(zero_copy_only=False)
            found = {f.name: found[f.name][mask] for f in added}
            lengths = np.add.reduceat(mask, np.cumsum(lengths) - lengths, dtype=np.int64)
        columns = rows.flatten() + [pa.array(found[f.name], pa.int32() if f.name == "_row" else pa.float64(), from_pandas=True) for f in added]
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, [*bars.names, *(f.name for f in added)]))

    def with_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).to_numpy(zero_copy_only=False)
            parts = np.cumsum(lengths) // ROWS
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    yield together(batch.slice(start, end - start))

    return F.arrow_udf(with_statistics, T.ArrayType(T.StructType([*bars.fields, *added])))
