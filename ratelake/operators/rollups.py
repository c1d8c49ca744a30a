"""Period summaries of Silver: monthly, quarterly, annual and whole-history rates.

Each rollup is a single ``groupBy().agg()``: Spark combines partial
aggregates (sums, counts and a partial product of growth factors) on every
task before the shuffle, so no group is gathered whole.  Only the
month-over-month change needs a window, and it runs over one row per month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import quarter_label
from ratelake.functions.rates import compound_from_product, compound_rate, growth_factor

MONTHLY_COLUMNS = [
    "series_id", "ano_mes", "media_diaria_mensal", "taxa_acumulada_mensal", "dias_uteis",
    "data_inicio", "data_fim", "variacao_mensal_pp", "is_base_month",
]
ANNUAL_COLUMNS = ["series_id", "ano", "media_diaria_anual", "taxa_acumulada_anual", "dias_uteis"]


def _period_aggregates(mean_name: str, rate_name: str, bounds: bool = True) -> list[Column]:
    aggs = [
        F.avg("valor").alias(mean_name),
        compound_rate("valor").alias(rate_name),
        F.count("valor").alias("dias_uteis"),
    ]
    if bounds:
        aggs += [F.min("data").alias("data_inicio"), F.max("data").alias("data_fim")]
    return aggs


def month_over_month(monthly: DataFrame, rate: str = "taxa_acumulada_mensal") -> DataFrame:
    """Add the change against the previous month present, and the base-month flag.

    Months are compared in label order across year ends; gaps are skipped.
    """
    w = Window.partitionBy("series_id").orderBy("ano_mes")
    return monthly.withColumns(
        {"prev_ano_mes": F.lag("ano_mes").over(w), "variacao_mensal_pp": F.col(rate) - F.lag(rate).over(w)}
    ).withColumn("is_base_month", F.col("prev_ano_mes").isNull())


def monthly_rates(silver: DataFrame) -> DataFrame:
    """Mean, compounded rate, count, first and last date of each series and month."""
    return silver.groupBy("series_id", "ano_mes").agg(*_period_aggregates("media_diaria_mensal", "taxa_acumulada_mensal"))


def monthly_rollup(silver: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per series and month: mean, compounded rate, count, first and last date, change.

    ``extra`` adds caller-supplied named aggregates beside the built-in ones.
    """
    aggs = _period_aggregates("media_diaria_mensal", "taxa_acumulada_mensal")
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    m = silver.groupBy("series_id", "ano_mes").agg(*aggs)
    out = month_over_month(m).drop("prev_ano_mes")
    return out.select(*MONTHLY_COLUMNS, *(extra or {}).keys())


def annual_rollup(silver: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per series and year, from the daily rows: mean, compounded rate and count."""
    aggs = _period_aggregates("media_diaria_anual", "taxa_acumulada_anual", bounds=False)
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return silver.groupBy("series_id", "ano").agg(*aggs).select(*ANNUAL_COLUMNS, *(extra or {}).keys())


def quarterly_rollup(silver: DataFrame) -> DataFrame:
    """Per series and calendar quarter, as the monthly rollup at quarter grain."""
    return silver.groupBy("series_id", quarter_label("data").alias("trimestre")).agg(
        *_period_aggregates("media_diaria", "taxa_acumulada")
    )


def period_aggregate(
    silver: DataFrame, grain: str, reducers: Mapping[str, Column]
) -> DataFrame:
    """Aggregate Silver by ``'month'`` or ``'year'`` with caller-supplied reducers.

    A reducer is any aggregate Column, e.g. ``{"p90": F.percentile_approx("valor", 0.9)}``
    or a grouped-aggregate pandas UDF; built-in aggregates stay JVM-side.
    """
    period = {"month": F.col("ano_mes"), "year": F.col("ano").cast("string")}[grain]
    return silver.groupBy("series_id", period.alias("period")).agg(
        *[c.alias(n) for n, c in reducers.items()]
    ).withColumn("grain", F.lit(grain))


def compound_rate_by_series(silver: DataFrame) -> DataFrame:
    """Compounded rate over each series' whole history, with its span and count."""
    return silver.groupBy("series_id").agg(
        compound_rate("valor").alias("taxa_acumulada"),
        F.min("data").alias("first_date"),
        F.max("data").alias("last_date"),
        F.count("valor").alias("observations"),
    )


def monthly_annual_consistency(monthly: DataFrame, annual: DataFrame) -> DataFrame:
    """Annual rate recompounded from the monthly rates, beside the annual rate."""
    by_year = monthly.groupBy("series_id", F.substring("ano_mes", 1, 4).cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("months"),
        compound_from_product(F.product(growth_factor("taxa_acumulada_mensal"))).alias("taxa_from_months"),
        F.sum("dias_uteis").alias("month_days"),
    )
    return annual.join(by_year, ["series_id", "ano"], "left").select(
        "series_id",
        "ano",
        F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
        "taxa_from_months",
        "taxa_acumulada_anual",
    )


def gold_rows(monthly: DataFrame, annual: DataFrame) -> DataFrame:
    """Monthly and annual rows in one long table keyed by ``(series_id, grain, period)``."""
    m = monthly.select(
        "series_id",
        F.lit("month").alias("grain"),
        F.col("ano_mes").alias("period"),
        F.col("media_diaria_mensal").alias("media_diaria"),
        F.col("taxa_acumulada_mensal").alias("taxa_acumulada"),
        "dias_uteis",
        "data_inicio",
        "data_fim",
        "variacao_mensal_pp",
        "is_base_month",
    )
    a = annual.select(
        "series_id",
        F.lit("year").alias("grain"),
        F.col("ano").cast("string").alias("period"),
        F.col("media_diaria_anual").alias("media_diaria"),
        F.col("taxa_acumulada_anual").alias("taxa_acumulada"),
        "dias_uteis",
        F.lit(None).cast("date").alias("data_inicio"),
        F.lit(None).cast("date").alias("data_fim"),
        F.lit(None).cast("double").alias("variacao_mensal_pp"),
        F.lit(None).cast("boolean").alias("is_base_month"),
    )
    return m.unionByName(a)
