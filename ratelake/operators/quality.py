"""Quality gates as report DataFrames.

A gate never raises here: it reports ``(series_id, gate, observed, passed)``
so that failing series can be listed, compared and kept out of a write while
passing series go ahead.  Layer jobs decide what to do with the report.

The six Silver gates are fused into one audit: records are first reduced to
one row per ``(series_id, data)``, so the only window (the date gap) runs over
distinct dates (at most one row per calendar day and series) however many
rows or repeats a load carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.typed import add_calendar, is_complete, type_records
from ratelake.spec import GOLD_GATES, SILVER_GATES, GoldRules, SilverRules


def outside(c: Column, lo: float, hi: float) -> Column:
    """Negated inclusive range test; a missing value counts as outside."""
    return ~F.coalesce(c.between(lo, hi), F.lit(False))


def silver_audit(
    current_records: DataFrame, rules: SilverRules = SilverRules(), keys: tuple[str, ...] = ("series_id",)
) -> DataFrame:
    """One wide row per series (or per ``keys``, e.g. per load) with every Silver gate metric.

    Columns: ``rows`` (records before any drop), ``cells`` (missing date
    cells plus missing value cells), ``malformed``, ``complete_rows``,
    ``distinct_dates``, ``out_of_range``, ``bad_years``, ``max_gap``.
    """
    t = type_records(current_records).withColumn("_complete", is_complete())
    per_date = t.groupBy(*keys, "data").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("data_status") == "missing").alias("missing_dates"),
        F.count_if(F.col("data_status") == "malformed").alias("malformed"),
        F.count_if(F.col("valor").isNull()).alias("null_values"),
        F.count_if(F.col("_complete")).alias("complete"),
        F.count_if(F.col("_complete") & outside(F.col("valor"), rules.value_min, rules.value_max)).alias(
            "out_of_range"
        ),
    )
    earlier = Window.partitionBy(*keys).orderBy("data").rowsBetween(Window.unboundedPreceding, -1)
    has_complete = F.col("complete") > 0
    prev_date = F.max(F.when(has_complete, F.col("data"))).over(earlier)
    per_date = per_date.withColumn("gap", F.when(has_complete, F.datediff("data", prev_date)))
    bad_year = has_complete & ~F.year("data").between(rules.year_min, rules.year_max)
    return per_date.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        (F.sum("missing_dates") + F.sum("null_values")).alias("cells"),
        F.sum("malformed").alias("malformed"),
        F.sum("complete").alias("complete_rows"),
        F.count_if(has_complete).alias("distinct_dates"),
        F.sum("out_of_range").alias("out_of_range"),
        F.count_distinct(F.when(bad_year, F.year("data"))).alias("bad_years"),
        F.max("gap").alias("max_gap"),
    )


def _gate(name: str, order: int, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("gate"),
        F.lit(order).alias("gate_order"),
        observed.cast("double").alias("observed"),
        F.coalesce(passed, F.lit(True)).alias("passed"),
    )


def silver_gate_columns(audit: DataFrame, rules: SilverRules = SilverRules()) -> list[Column]:
    """The six Silver gates of an audit row, in evaluation order."""
    ratio = F.try_divide(F.col("cells").cast("double"), F.col("rows").cast("double"))
    gap = F.col("max_gap")
    dups = F.col("complete_rows") - F.col("distinct_dates")
    specs = {
        "date_format": (F.col("malformed"), F.col("malformed") == 0),
        "null_ratio": (ratio, ratio <= rules.null_ratio_max),
        "value_range": (F.col("out_of_range"), F.col("out_of_range") == 0),
        "allowed_years": (F.col("bad_years"), F.col("bad_years") == 0),
        "unique_dates": (dups, dups == 0),
        "max_gap": (gap, gap <= rules.max_gap_days),
    }
    return [_gate(g, i + 1, *specs[g]) for i, g in enumerate(SILVER_GATES)]


def _long_report(wide: DataFrame, gates: list[Column]) -> DataFrame:
    arr = F.array(*gates)
    first_fail = F.array_min(F.transform(F.filter(arr, lambda g: ~g["passed"]), lambda g: g["gate_order"]))
    return (
        wide.select("series_id", F.explode(arr).alias("g"), first_fail.alias("_first"))
        .select(
            "series_id",
            "g.gate",
            "g.gate_order",
            "g.observed",
            "g.passed",
            F.coalesce(F.col("g.gate_order") == F.col("_first"), F.lit(False)).alias("first_failure"),
        )
    )


def series_quality_report(audit: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """All six Silver gates per series in order, the first failure marked."""
    return _long_report(audit, silver_gate_columns(audit, rules))


def silver_verdict(
    audit: DataFrame, rules: SilverRules = SilverRules(), keys: tuple[str, ...] = ("series_id",)
) -> DataFrame:
    """Per series: ``passed`` (all six gates), ``failed_gate`` (first failing) and ``silver_rows``."""
    arr = F.array(*silver_gate_columns(audit, rules))
    failing = F.filter(arr, lambda g: ~g["passed"])
    return audit.select(
        *keys,
        (F.size(failing) == 0).alias("passed"),
        F.try_element_at(failing, F.lit(1))["gate"].alias("failed_gate"),
        F.try_element_at(failing, F.lit(1))["observed"].alias("failed_observed"),
        F.col("complete_rows").alias("silver_rows"),
    )


def single_gate(audit: DataFrame, gate: str, rules: SilverRules = SilverRules()) -> DataFrame:
    """``(series_id, gate, observed, passed)`` of one Silver gate."""
    col = silver_gate_columns(audit, rules)[SILVER_GATES.index(gate)]
    return audit.select("series_id", col.alias("g")).select("series_id", "g.gate", "g.observed", "g.passed")


def null_ratio_gate(audit: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Null-cell gate with its cell and row counts."""
    g = silver_gate_columns(audit, rules)[SILVER_GATES.index("null_ratio")]
    return audit.select("series_id", g.alias("g"), "cells", "rows").select(
        "series_id", "g.gate", "cells", "rows", "g.observed", "g.passed"
    )


def value_range_violations(clean: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Complete records outside the accepted daily range, infinities included."""
    return clean.where(outside(F.col("valor"), rules.value_min, rules.value_max)).select(
        "series_id", "record_no", "data", "valor"
    )


def unexpected_years(clean: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Observed years that are not allowed years, with their record counts."""
    return (
        clean.where(~F.col("ano").between(rules.year_min, rules.year_max))
        .groupBy("series_id", "ano")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_dates(clean: DataFrame) -> DataFrame:
    """Dates present more than once in a series, with copies and distinct values."""
    return (
        clean.groupBy("series_id", "data")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("valor").alias("distinct_values"))
        .where("copies >= 2")
        .withColumn("surplus", F.col("copies") - 1)
    )


def date_gaps(clean: DataFrame) -> DataFrame:
    """Calendar days since the previous distinct observed date of the series."""
    dates = clean.select("series_id", "data").distinct()
    w = Window.partitionBy("series_id").orderBy("data")
    return dates.withColumn("gap_days", F.datediff("data", F.lag("data").over(w)))


def series_extremes(clean: DataFrame) -> DataFrame:
    """Largest gap, thinnest month, first and last date and counts per series."""
    per_date = clean.groupBy("series_id", "data").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("series_id").orderBy("data")
    per_date = per_date.withColumns(
        {"gap": F.datediff("data", F.lag("data").over(w)), "ano_mes": F.date_format("data", "yyyy-MM")}
    )
    per_month = per_date.groupBy("series_id", "ano_mes").agg(
        F.sum("n").alias("month_rows"),
        F.max("gap").alias("gap"),
        F.min("data").alias("first_date"),
        F.max("data").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
    )
    return per_month.groupBy("series_id").agg(
        F.max("gap").alias("max_gap_days"),
        F.min("month_rows").alias("min_month_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("month_rows").alias("complete_rows"),
        F.sum("dates").alias("distinct_dates"),
    )


def weekend_observations(clean: DataFrame) -> DataFrame:
    """Complete records dated on a Saturday or Sunday."""
    return clean.where(F.weekday("data") >= 5).select("series_id", "record_no", "data", "valor", "dia_semana")


# ---------------------------------------------------------------- Gold gates


def gold_audit(monthly: DataFrame, annual: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Per series: thinnest month and count of years outside the annual range."""
    m = monthly.groupBy("series_id").agg(
        F.min("dias_uteis").alias("min_month_rows"), F.count(F.lit(1)).alias("monthly_rows")
    )
    a = annual.groupBy("series_id").agg(
        F.count_if(outside(F.col("taxa_acumulada_anual"), rules.annual_min, rules.annual_max)).alias(
            "bad_years"
        ),
        F.count(F.lit(1)).alias("annual_rows"),
    )
    return m.join(a, "series_id", "full")


def gold_gate_columns(audit: DataFrame, rules: GoldRules = GoldRules()) -> list[Column]:
    """The two Gold gates of an audit row, in evaluation order."""
    m = F.col("min_month_rows")
    b = F.coalesce(F.col("bad_years"), F.lit(0))
    specs = {
        "month_completeness": (m, m >= rules.min_month_rows),
        "annual_range": (b, b == 0),
    }
    return [_gate(g, i + 1, *specs[g]) for i, g in enumerate(GOLD_GATES)]


def gold_quality_report(audit: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Both Gold gates per series in order, the first failure marked."""
    return _long_report(audit, gold_gate_columns(audit, rules))


def gold_verdict(audit: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Per series: ``passed`` (both gates) and ``failed_gate``, with row counts."""
    arr = F.array(*gold_gate_columns(audit, rules))
    failing = F.filter(arr, lambda g: ~g["passed"])
    return audit.select(
        "series_id",
        (F.size(failing) == 0).alias("passed"),
        F.try_element_at(failing, F.lit(1))["gate"].alias("failed_gate"),
        F.try_element_at(failing, F.lit(1))["observed"].alias("failed_observed"),
        "monthly_rows",
        "annual_rows",
    )


def single_gold_gate(audit: DataFrame, gate: str, rules: GoldRules = GoldRules()) -> DataFrame:
    """``(series_id, gate, observed, passed)`` of one Gold gate."""
    col = gold_gate_columns(audit, rules)[GOLD_GATES.index(gate)]
    return audit.select("series_id", col.alias("g")).select("series_id", "g.gate", "g.observed", "g.passed")


def select_annual_violations(annual: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Years whose compounded annual rate breaks the Gold range."""
    return annual.where(outside(F.col("taxa_acumulada_anual"), rules.annual_min, rules.annual_max)).select(
        "series_id", "ano", "taxa_acumulada_anual"
    )


__all__ = [
    "add_calendar",
    "date_gaps",
    "duplicate_dates",
    "gold_audit",
    "gold_quality_report",
    "gold_verdict",
    "null_ratio_gate",
    "select_annual_violations",
    "series_extremes",
    "series_quality_report",
    "silver_audit",
    "silver_verdict",
    "single_gate",
    "single_gold_gate",
    "unexpected_years",
    "value_range_violations",
    "weekend_observations",
]
