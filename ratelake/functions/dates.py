"""Date typing and calendar attributes as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelake.spec import DATE_TEXT_PATTERN, MISSING_DATE_TEXTS, WEEKDAY_LABELS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text) -> Column:
    """Strictly parse ``d/M/yyyy`` text; anything else (or an impossible date) is NULL.

    The parts are put in ISO order and cast, which takes a fraction of the time of a parser with a format.
    """
    t = _col(text)
    day, month, year = F.substring_index(t, "/", 1), F.substring_index(F.substring_index(t, "/", 2), "/", -1), F.substring_index(t, "/", -1)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date"))


def date_status(text, parsed=None) -> Column:
    """'valid', 'missing' (null, empty, NaT, nan) or 'malformed' for raw date text; ``parsed`` is its date, if there is one already."""
    t = _col(text)
    parsed = day_first_date(t) if parsed is None else _col(parsed)
    return (
        F.when(t.isNull() | t.isin(*MISSING_DATE_TEXTS), F.lit("missing"))
        .when(parsed.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def year_month_label(d) -> Column:
    """Zero-padded ``yyyy-MM`` label of a date.

    It is the start of the date's own text, which takes a fraction of the time of a format, except in years beyond four digits.
    """
    day = _col(d).cast("date")
    return F.when(F.year(day).between(1, 9999), F.substring(day.cast("string"), 1, 7)).otherwise(F.date_format(day, "yyyy-MM"))


def quarter_label(d) -> Column:
    """``yyyy-Qn`` label of a date."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def weekday_label(d) -> Column:
    """Portuguese weekday name; ``weekday`` is 0 on Monday."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.weekday(_col(d)) + 1)


def is_weekday(d) -> Column:
    """Monday to Friday."""
    return F.weekday(_col(d)) < 5


def weekday_count(start, end) -> Column:
    """Monday-to-Friday days in ``[start, end]``, both ends included; 0 if reversed.

    Closed form: count whole weeks and the leftover days from the Monday on or
    before ``start``, then remove the weekdays before ``start``.
    """
    s, e = _col(start), _col(end)
    w = F.weekday(s)
    t = F.datediff(e, s) + 1 + w
    n = F.lit(5) * F.floor(t / 7).cast("int") + F.least(t % 7, F.lit(5)) - F.least(w, F.lit(5))
    return F.when(F.datediff(e, s) < 0, F.lit(0)).otherwise(F.greatest(F.lit(0), n)).cast("int")
