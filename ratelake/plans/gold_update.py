"""Gold kept current load by load: only the months that a load touches are computed again.

The latest value of each series and date is stored with the load that brought it. New loads are merged into that
history. A month is touched if a date is added or gets another value, and so is the next month present after it,
whose change is measured against it. Their rates and those of their years are computed from the history; all other
months and years stay as stored.

Both Gold gates judge the whole series. One that fails keeps what was published of it, while its history goes on, so it
is published whole once it passes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import year_month_label
from ratelake.operators.loads import merge_latest_observations
from ratelake.operators.quality import gold_audit, gold_verdict
from ratelake.operators.rollups import ANNUAL_COLUMNS, MONTHLY_COLUMNS, annual_rollup, month_over_month, monthly_rates
from ratelake.plans.gold_job import with_year
from ratelake.plans.layers import (
    ANNUAL_SCHEMA, HISTORY_SCHEMA, MONTHLY_SCHEMA, LayerStore, Staging, overwrite_series, read_layer, write_table,
)
from ratelake.spec import GoldRules


def _merge(history: DataFrame, new: DataFrame) -> DataFrame:
    """The history with new values in place, and whether each date was ``changed``.

    The later load wins, so loads may come in any order and more than once.
    """
    keys = ["series_id", "data"]
    of = ("loaded_at", "load_id", "valor")
    old = history.select(*keys, F.struct(*of).alias("old"))
    both = old.join(new.select(*keys, F.struct(*of).alias("new")), keys, "full")
    wins = F.col("new").isNotNull() & (F.col("old").isNull() | (F.struct("new.loaded_at", "new.load_id") > F.struct("old.loaded_at", "old.load_id")))
    kept = F.when(wins, F.col("new")).otherwise(F.col("old"))
    changed = wins & ~F.col("new.valor").eqNullSafe(F.col("old.valor"))
    return both.select(*keys, kept.alias("kept"), changed.alias("changed")).select(
        *keys, "kept.valor", "kept.load_id", "kept.loaded_at", F.year("data").alias("ano"), "changed"
    )


def update_gold(spark: SparkSession, bronze: DataFrame, store: LayerStore, rules: GoldRules = GoldRules()) -> DataFrame:
    """Merge the loads in ``bronze`` into the stored history and bring Gold up to date; return the months computed again.

    A row has the columns of the monthly table, ``changed_dates`` (added or changed in the month, 0 if only the month before
    was touched) and ``published`` (the series passes both Gold gates). Loads that are known already change nothing.
    """
    staging = Staging(spark, store)
    new = staging.write(merge_latest_observations(bronze), "new")
    series = staging.write(new.select("series_id").distinct(), "series")
    history = read_layer(spark, store.history, HISTORY_SCHEMA).join(series, "series_id", "left_semi")
    merged = staging.write(_merge(history, new).withColumn("ano_mes", year_month_label("data")), "merged")
    overwrite_series(merged.drop("changed", "ano_mes"), store.history, ["data"], series, staging, staged=True)

    touched = staging.write(merged.where("changed").groupBy("series_id", "ano_mes").agg(F.count("*").alias("changed_dates")), "touched")
    series = staging.write(touched.select("series_id").distinct(), "touched_series")
    years = touched.select("series_id", F.substring("ano_mes", 1, 4).cast("int").alias("ano")).distinct()

    def current(path: str, schema: str, columns: list[str], again: DataFrame, periods: DataFrame, keys: list[str]) -> DataFrame:
        """The stored periods of the touched series, with those computed ``again``, the touched ``periods``, in place."""
        stored = read_layer(spark, path, schema).select(*columns).join(series, "series_id", "left_semi")
        return stored.join(periods, keys, "left_anti").unionByName(again)

    rates = monthly_rates(merged.join(touched, ["series_id", "ano_mes"], "left_semi"))
    columns = [c for c in MONTHLY_COLUMNS if c in rates.columns]
    months = month_over_month(current(store.all_months, MONTHLY_SCHEMA, columns, rates, touched, ["series_id", "ano_mes"]))
    in_order = Window.partitionBy("series_id").orderBy("ano_mes")
    months = months.join(touched, ["series_id", "ano_mes"], "left").withColumn("after", F.lag("changed_dates").over(in_order))
    months = staging.write(months, "months")
    annual = annual_rollup(merged.join(years, ["series_id", "ano"], "left_semi"))
    annual = staging.write(current(store.all_years, ANNUAL_SCHEMA, ANNUAL_COLUMNS, annual, years, ["series_id", "ano"]), "years")

    monthly = with_year(months.select(*MONTHLY_COLUMNS))
    verdict = staging.write(gold_verdict(gold_audit(monthly, annual, rules), rules), "verdict")
    passing = verdict.where("passed").select("series_id")
    for rows, everything, published, order in (
        (monthly, store.all_months, store.gold_monthly, ["ano_mes"]),
        (annual, store.all_years, store.gold_annual, []),
    ):
        overwrite_series(rows, everything, order, series, staging, staged=True)
        overwrite_series(rows.join(passing, "series_id", "left_semi"), published, order, passing, staging)

    report = months.where("changed_dates IS NOT NULL OR after IS NOT NULL").join(verdict.select("series_id", "passed"), "series_id")
    path = store.staging("gold_update")
    write_table(
        report.select(*MONTHLY_COLUMNS, F.coalesce("changed_dates", F.lit(0).cast("long")).alias("changed_dates"), F.col("passed").alias("published")), path
    )
    staging.clear()
    return spark.read.parquet(path)
