"""Scalar column functions.

Everything here composes built-in expressions, so it stays inside whole-stage
code generation. Ratios never throw: a null operand or a zero divisor gives
null, which is how missing prices are reported everywhere in the library.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F, types as T

ColumnOrName = Column | str

# Market holidays of the trading calendar as (month, day); weekends are closed too.
HOLIDAYS = ((1, 1), (7, 4), (12, 25), (12, 26))


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN counts as a missing value; Spark would otherwise sort it above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.try_divide(_col(num), _col(den))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from start to end."""
    return F.datediff(_col(end), _col(start))


def closed_day(d: ColumnOrName) -> Column:
    """True on Saturdays, Sundays and the four fixed market holidays."""
    d = _col(d)
    holiday = F.lit(False)
    for month, day in HOLIDAYS:
        holiday = holiday | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return F.dayofweek(d).isin(1, 7) | holiday


def trading_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of trading days strictly between two dates (0 when adjacent)."""
    start, end = _col(start), _col(end)
    inner = F.sequence(F.date_add(start, 1), F.date_sub(end, 1))
    open_days = F.filter(inner, lambda d: ~closed_day(d))
    return F.when(F.datediff(end, start) > 1, F.size(open_days)).otherwise(F.lit(0))


#: Doubles from here on are multiples of 1/8, so up to three decimals of them never need rounding.
WHOLE_FROM = 1e15


def _rounded(x: Column, digits: int) -> Column:
    """The decimal that the shortest text of ``x`` spells, rounded half toward +infinity; null from 1e15 on."""
    exact = F.when(F.abs(x) < WHOLE_FROM, x).cast("string").try_cast(T.DecimalType(37, 22))
    return F.floor(exact + F.lit(Decimal(5).scaleb(-digits - 1)), F.lit(digits))


def round_half_up(x: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` (at most 3) decimals, halves toward +infinity, on the shortest decimal form.

    The double is first turned into the decimal its shortest text spells, so
    1.0005 rounds to 1.001 and -1.0005 to -1.0, as a user reading the printed
    value would expect. Returns a double; NaN gives null.
    """
    x = nan_to_null(x)
    return F.coalesce(_rounded(x, digits).cast(T.DoubleType()), x)


def _plain_decimal_text(x: Column, digits: int) -> Column:
    x = nan_to_null(x)
    number = F.coalesce(_rounded(x, digits).cast("string"), x.try_cast(T.DecimalType(38, 3)).cast("string"), x.cast("string"))
    text = F.when(number.contains("."), F.regexp_replace(number, r"\.?0+$", "")).otherwise(number)
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def percent_text(gross: ColumnOrName, digits: int = 3) -> Column:
    """A gross ratio as net percent text: 1.02 becomes '2%'. Null stays null."""
    pct = (_col(gross) - 1) * 100
    return F.concat(_plain_decimal_text(pct, digits), F.lit("%"))


def direction(gross: ColumnOrName) -> Column:
    """-1, 0 or 1 as a gross ratio is below, at or above 1."""
    g = _col(gross)
    return F.signum(g - 1).cast(T.IntegerType())
