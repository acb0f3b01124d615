"""Native column expressions (no Python per row; all run inside whole-stage codegen).

Calendar helpers work on epoch microseconds, so their results are UTC dates and hours
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(release_date: Column | str) -> Column:
    """Year in the first four characters of the raw release text, when they are four digits.

    The time-zone offset of the text is ignored on purpose: ``2000-01-01T00:00:00+02:00``
    is a 2000 release.  Null, empty or other text gives null.
    """
    head = F.substring(_col(release_date), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def five_year_period(year: Column | str, later: str = "drop", earlier: str = "drop") -> Column:
    """Five-year period start (2000, 2005, 2010, 2015) for years 2000-2019.

    ``later`` and ``earlier`` say what happens to years after 2019 or before 2000:
    ``"drop"`` gives null, ``"zero"`` puts them in a catch-all period 0.
    """
    y = _col(year)
    period = F.when(y.between(2000, 2019), y - y % 5)
    if later == "zero":
        period = period.when(y > 2019, F.lit(0))
    if earlier == "zero":
        period = period.when(y < 2000, F.lit(0))
    return period.cast("int")


def word_count(summary: Column | str) -> Column:
    """Pieces after splitting on the single space character, empty pieces included.

    Doubled, leading and trailing spaces add words; tabs and newlines do not separate.
    The empty string has one piece; null stays null.
    """
    s = _col(summary)
    return F.when(s.isNotNull(), F.size(F.split(s, " ", -1))).cast("int")


def profit_pct(revenue: Column | str, cost: Column | str) -> Column:
    """``(revenue - cost) * 100 / cost``: exact integer product, then double division.

    Null unless both amounts are known (non-null and non-zero).  Decimal arithmetic keeps
    the product exact for any pair of 64-bit amounts.
    """
    r, c = _col(revenue), _col(cost)
    known = r.isNotNull() & c.isNotNull() & (r != 0) & (c != 0)
    product = (r.cast("decimal(20,0)") - c.cast("decimal(20,0)")) * F.lit(100).cast("decimal(3,0)")
    return F.when(known, product.cast("double") / c.cast("double"))


def is_valid_rating(rating: Column | str) -> Column:
    """True for a half step from 0.5 to 5.0; false for null, NaN and off-scale values."""
    r = _col(rating)
    return F.coalesce(r.between(0.5, 5.0) & (r * 2 == F.floor(r * 2)), F.lit(False))


def percentage(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` as a double; null when total is zero or null."""
    p, t = _col(part), _col(total)
    return F.when(t > 0, (p * 100).cast("double") / t)


def exact_sum(rating: Column | str) -> Column:
    """Order-independent sum of ratings as stored (17 decimals), for exact threshold tests on means."""
    return F.sum(_col(rating).try_cast("decimal(28,17)"))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts)).cast("int")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours as a double (negative when ``later`` is earlier)."""
    return (_micros(later) - _micros(earlier)).cast("double") / F.lit(float(MICROS_PER_HOUR))
