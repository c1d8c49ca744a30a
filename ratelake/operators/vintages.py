"""Every version of the monthly rates, so that a report can be reproduced as it stood at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.rates import compound_from_product, growth_factor
from ratelake.operators.loads import complete_load_records, distinct_records, passing_loads, with_previous_value

_DAYS = [f"day_{day}" for day in range(1, 32)]


def monthly_rate_vintages(bronze: DataFrame, passing: DataFrame | None = None) -> DataFrame:
    """One row per series, month and load that added a date to the month or changed one of its values.

    Loads that pass every Silver gate on their own are merged in the order of ``loaded_at``, then ``load_id``.
    ``taxa_acumulada_mensal`` and ``dias_uteis`` cover the month as merged right after the load, which holds from
    ``valid_from`` until ``valid_to``, null for the version in force.

    A version is one row with a column for each day of the month, null where its load changed nothing.  Carrying the
    last value of each day forward completes it, so the work grows with the changes, not with the square of the
    versions, and reloads that repeat known values are gone before the months are put together.  ``passing`` holds the
    loads that pass, if they are known already.
    """
    passing = passing_loads(distinct_records(bronze)) if passing is None else passing
    # Complete records count restart copies once, so the log is read as it is.
    good = complete_load_records(bronze.join(passing, ["series_id", "load_id"], "left_semi"))
    changed = with_previous_value(good).where("previous_load_id IS NULL OR valor <> previous_valor")
    versions = changed.groupBy("series_id", F.date_format("data", "yyyy-MM").alias("ano_mes"), "loaded_at", "load_id").agg(
        *(F.max(F.when(F.dayofmonth("data") == day, F.col("valor"))).alias(name) for day, name in enumerate(_DAYS, 1))
    )
    in_order = Window.partitionBy("series_id", "ano_mes").orderBy("loaded_at", "load_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = versions.select(
        "series_id",
        "ano_mes",
        "load_id",
        F.array_compact(F.array(*(F.last(day, ignorenulls=True).over(so_far) for day in _DAYS))).alias("values"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
    )
    product = F.aggregate("values", F.lit(1.0), lambda so_far, rate: so_far * growth_factor(rate))
    return merged.select(
        "series_id",
        "ano_mes",
        "load_id",
        compound_from_product(product).alias("taxa_acumulada_mensal"),
        F.size("values").cast("bigint").alias("dias_uteis"),
        "valid_from",
        "valid_to",
    )
