"""Quantiles of daily rates over any range of months, from one stored sketch per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketches of this size are off by about half a percent of the ranks; merging does not add to that.
SKETCH_SIZE = 512
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def monthly_sketches(silver: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``ano_mes``, the number ``n`` of values of all series in it, and a mergeable quantile ``sketch`` of them."""
    return silver.groupBy("ano_mes").agg(F.count("valor").alias("n"), F.kll_sketch_agg_double("valor", size).alias("sketch")).where("n > 0")


def period_quantiles(sketches: DataFrame, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """One row per range of months, ends included, that starts and ends with months in ``sketches``.

    ``sketches`` has a row per calendar month. For each first month the sketches of the later ones are merged one after the other.
    """
    firsts = F.collect_list("ano_mes").over(Window.orderBy("ano_mes"))
    periods = sketches.withColumn("firsts", firsts).withColumn("mes_inicio", F.explode("firsts"))
    growing = Window.partitionBy("mes_inicio").orderBy("ano_mes")
    merged = periods.select(
        "mes_inicio", F.col("ano_mes").alias("mes_fim"), F.sum("n").over(growing).alias("n"), F.kll_merge_agg_double("sketch").over(growing).alias("sketch")
    )
    return merged.select(
        "mes_inicio", "mes_fim", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    )
