"""Analyses built on the layers: accumulated rates over windows, calendar
coverage, cross-series comparisons, catalogue labels and approximate profiles.

Every window below runs over a bounded number of rows per partition (dates of
one series and year, or months of one series), and range joins are turned into
equi-joins on calendar months so that the fan-out of a request is bounded by
the months it spans, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import day_first_date, weekday_count, weekday_label
from ratelake.functions.rates import compound_from_product, compound_rate, growth_factor
from ratelake.functions.values import parse_rate
from ratelake.functions.text import nfc_strip, strip_text


def window_compound_rate(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Compounded Silver rate of each request's series over its window, ends included.

    Months wholly inside a window use a monthly partial product; only the
    first and last month of the window read daily rows.  Requests with no
    rows in their window give 0 and NULL dates.
    """
    req = requests.select(
        "request_id",
        "series_id",
        day_first_date("date_from").alias("ws"),
        day_first_date("date_to").alias("we"),
    )
    months = req.where(F.col("ws") <= F.col("we")).select(
        "request_id", "series_id", "ws", "we",
        F.explode(F.sequence(F.trunc("ws", "month"), F.trunc("we", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    full = (F.col("m") >= F.col("ws")) & (F.last_day("m") <= F.col("we"))
    day = silver.select("series_id", "data", "valor", F.trunc("data", "month").alias("m"))
    per_month = day.groupBy("series_id", "m").agg(
        F.product(growth_factor("valor")).alias("p"),
        F.count("valor").alias("n"),
        F.min("data").alias("lo"),
        F.max("data").alias("hi"),
    )
    inner = months.where(full).join(per_month, ["series_id", "m"]).select("request_id", "p", "n", "lo", "hi")
    edge = (
        months.where(~full)
        .join(day, ["series_id", "m"])
        .where(F.col("data").between(F.col("ws"), F.col("we")))
        .groupBy("request_id")
        .agg(
            F.product(growth_factor("valor")).alias("p"),
            F.count("valor").alias("n"),
            F.min("data").alias("lo"),
            F.max("data").alias("hi"),
        )
    )
    parts = inner.unionByName(edge).groupBy("request_id").agg(
        F.product("p").alias("p"), F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return req.join(parts, "request_id", "left").select(
        "request_id",
        "series_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("observations"),
        compound_from_product("p").alias("taxa_acumulada"),
        F.col("lo").alias("first_date"),
        F.col("hi").alias("last_date"),
    )


def constant_rate_periods(silver: DataFrame) -> DataFrame:
    """Longest runs of observed dates with one rate, and the step from the run before.

    Days without an observation don't end a run.  Windows see one row per series and date.
    """
    by_date = Window.partitionBy("series_id").orderBy("data")
    changed = F.coalesce(F.col("valor") != F.lag("valor").over(by_date), F.lit(True))
    runs = silver.withColumn("_changed", changed).withColumn("_run", F.count_if("_changed").over(by_date))
    periods = runs.groupBy("series_id", "_run").agg(
        F.min("data").alias("data_inicio"),
        F.max("data").alias("data_fim"),
        F.min("valor").alias("valor"),
        F.count("valor").alias("dias_uteis"),
        compound_rate("valor").alias("taxa_acumulada"),
    )
    step = F.col("valor") - F.lag("valor").over(Window.partitionBy("series_id").orderBy("_run"))
    return periods.withColumn("variacao_pp", step).drop("_run")


def refetch_plan(latest: DataFrame) -> DataFrame:
    """Date windows of the business days that each series lacks between its first and last observation.

    A business day is a weekday on which some series has an observation; other weekdays are holidays.  Business
    days are numbered, so a hole is a jump in the numbers of a series' own days, and no missing day is generated.
    The numbering sorts one row per calendar date, however many series there are.
    """
    business = F.weekday("data") < 5
    days = latest.select("data").distinct().withColumn("no", F.count_if(business).over(Window.orderBy("data")))
    series = Window.partitionBy("series_id")
    # On a weekend only the first and last observation matter: holes begin after the one and end before the other.
    held = (
        latest.join(days, "data")
        .withColumns({"first": F.min("data").over(series), "last": F.max("data").over(series)})
        .where(business | F.col("data").isin(F.col("first"), F.col("last")))
        .withColumn("after", F.lag("no").over(series.orderBy("data")) + 1)
        .withColumn("before", F.when(business, F.col("no") - 1).otherwise(F.col("no")))
        .where("before >= after")
    )
    numbered = days.where(business)
    start = numbered.select(F.col("no").alias("after"), F.date_format("data", "dd/MM/yyyy").alias("date_from"))
    end = numbered.select(F.col("no").alias("before"), F.date_format("data", "dd/MM/yyyy").alias("date_to"))
    return held.join(start, "after").join(end, "before").select(
        "series_id", "date_from", "date_to", (F.col("before") - F.col("after") + 1).alias("missing_days")
    )


def _month_index(ano_mes: str = "ano_mes"):
    return F.substring(ano_mes, 1, 4).cast("int") * 12 + F.substring(ano_mes, 6, 2).cast("int") - 1


def trailing_12m_compound(monthly: DataFrame) -> DataFrame:
    """Twelve calendar months of monthly rates compounded, ending at each month."""
    w = Window.partitionBy("series_id").orderBy("_idx").rangeBetween(-11, 0)
    m = monthly.withColumn("_idx", _month_index())
    return m.select(
        "series_id",
        "ano_mes",
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
        compound_from_product(F.product(growth_factor("taxa_acumulada_mensal")).over(w)).alias("taxa_12m"),
    ).withColumn("complete", F.col("months_present") == 12)


def year_to_date_compound(silver: DataFrame) -> DataFrame:
    """Running compounded rate within each calendar year, per observed date."""
    w = Window.partitionBy("series_id", "ano").orderBy("data").rangeBetween(Window.unboundedPreceding, 0)
    return silver.select(
        "series_id",
        "data",
        F.count("valor").over(w).alias("ytd_observations"),
        compound_from_product(F.product(growth_factor("valor")).over(w)).alias("ytd_taxa"),
    )


def monthly_cross_section(monthly: DataFrame) -> DataFrame:
    """Per month, across series: count, lowest, highest and mean monthly rate."""
    t = F.col("taxa_acumulada_mensal")
    return monthly.groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("series"),
        F.min(t).alias("min_taxa"),
        F.max(t).alias("max_taxa"),
        F.avg(t).alias("mean_taxa"),
        F.min(F.struct(t.alias("t"), F.col("series_id").alias("s"))).getField("s").alias("lowest_series_id"),
        (-F.max(F.struct(t.alias("t"), (-F.col("series_id")).alias("s"))).getField("s")).alias("highest_series_id"),
    )


def _series_spans(silver: DataFrame) -> DataFrame:
    return silver.groupBy("series_id").agg(F.min("data").alias("first"), F.max("data").alias("last"))


def monthly_coverage(silver: DataFrame) -> DataFrame:
    """Calendar weekdays against observed weekdays per month of each series' span."""
    spans = _series_spans(silver)
    months = spans.select(
        "series_id", "first", "last",
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    months = months.select(
        "series_id",
        F.date_format("m", "yyyy-MM").alias("ano_mes"),
        weekday_count(F.greatest("m", "first"), F.least(F.last_day("m"), F.col("last"))).alias("expected_weekdays"),
    )
    wk = F.weekday("data") < 5
    seen = silver.groupBy("series_id", F.date_format("data", "yyyy-MM").alias("ano_mes")).agg(
        F.count_distinct(F.when(wk, F.col("data"))).alias("observed_weekdays"),
        F.count_if(~wk).alias("weekend_rows"),
    )
    j = months.join(seen, ["series_id", "ano_mes"], "left")
    obs = F.coalesce("observed_weekdays", F.lit(0)).cast("int")
    return j.select(
        "series_id",
        "ano_mes",
        "expected_weekdays",
        obs.alias("observed_weekdays"),
        (F.col("expected_weekdays") - obs).alias("missing_weekdays"),
        F.coalesce("weekend_rows", F.lit(0)).cast("int").alias("weekend_rows"),
    )


def missing_weekdays(silver: DataFrame) -> DataFrame:
    """Monday-to-Friday dates inside each series' span with no observation."""
    spans = _series_spans(silver)
    days = spans.select("series_id", F.explode(F.sequence("first", "last")).alias("data")).where(
        F.weekday("data") < 5
    )
    have = silver.select("series_id", "data")
    return days.join(have, ["series_id", "data"], "left_anti").withColumn("dia_semana", weekday_label("data"))


def top_series_by_annual_rate(annual: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """Per year, the ``k`` series with the highest compounded annual rate.

    Two-phase: a top-k within hash buckets of series first, then the final
    top-k over at most ``buckets * k`` candidates per year, so one year never
    gathers every series into one task.  The first phase keeps every series
    that could rank, so the result is exact.
    """
    order = [F.col("taxa_acumulada_anual").desc_nulls_last(), F.col("series_id").asc()]
    b = annual.withColumn("_b", F.pmod(F.xxhash64("series_id"), F.lit(buckets)))
    pre = b.withColumn("_r", F.row_number().over(Window.partitionBy("ano", "_b").orderBy(*order))).where(
        F.col("_r") <= k
    )
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("ano").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "ano", F.col("rank").cast("int").alias("rank"), "series_id", "taxa_acumulada_anual", "dias_uteis"
    )


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue labels for readers: title trimmed and NFC-composed, unit trimmed.

    Python runs once per catalogue row (one per series), never per observation.
    """
    return catalog.select(
        "series_id", "series_code", nfc_strip("title").alias("title"), strip_text("unit").alias("unit")
    )


def catalog_monthly_report(monthly: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly compounded rates labelled with catalogue metadata when present."""
    return monthly.join(clean_catalog(catalog), "series_id", "left").select(
        "series_id", "ano_mes", "series_code", "title", "unit", "taxa_acumulada_mensal", "dias_uteis"
    )


def approx_rate_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each series' values."""
    q = F.percentile_approx("valor", [0.1, 0.5, 0.9], accuracy)
    return latest.groupBy("series_id").agg(F.count("valor").alias("n"), q.alias("q")).select(
        "series_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def approx_distinct_dates(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct valid dates per series over all loads (HyperLogLog++)."""
    d = day_first_date("data")
    return bronze.groupBy("series_id").agg(
        F.approx_count_distinct(d, rsd).alias("distinct_dates_approx"), F.count(F.lit(1)).alias("raw_rows")
    )


# Rates above this many percent a day are read as annual percentages: no daily
# interest rate in the catalogue comes near 1 % a day.
ANNUAL_SCALE_THRESHOLD = 1.0


def _squeezed(c: str):
    """Lower-case text with all white space removed."""
    return F.regexp_replace(F.lower(F.col(c)), r"\s+", "")


def annual_as_daily(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bronze records of the series quoted in percent per year, with daily rates in place of the annual ones.

    A year has 252 business days.  Below -100 % a year there is no daily rate; such a value becomes -100, which no
    gate accepts.  Text that is no number stays as it is.
    """
    annual = catalog.where(_squeezed("unit").isin("%a.a.", "%p.a.")).select("series_id")
    growth = growth_factor(parse_rate("valor"))
    yearly = F.when(growth < 0, 0.0).otherwise(growth)
    daily = (F.pow(yearly, F.lit(1 / 252)) - 1) * 100
    return bronze.join(annual, "series_id", "left_semi").withColumn("valor", F.coalesce(daily.cast("string"), "valor"))


def normalise_catalog_labels(catalog: DataFrame) -> DataFrame:
    """Catalogue labels reduced to comparable values, one row per series.

    ``unit_norm``: 'percent_per_day' for `% a.d.`, `% p.d.` and `percent per
    day` in any case or spacing, 'percent_per_year' for `% a.a.` and
    `% p.a.`, 'other' for anything else, null when the unit is missing.
    ``periodicity_norm``: 'daily' for `D` or `daily` in any case.
    ``publisher_norm``: trimmed and lower-cased.
    """
    unit = _squeezed("unit")
    unit_norm = (
        F.when(F.col("unit").isNull(), F.lit(None).cast("string"))
        .when(unit.isin("%a.d.", "%p.d.", "percentperday"), "percent_per_day")
        .when(unit.isin("%a.a.", "%p.a.", "percentperyear"), "percent_per_year")
        .otherwise("other")
    )
    per = _squeezed("periodicity")
    periodicity_norm = F.when(per.isin("d", "daily"), "daily").otherwise(per)
    return catalog.select(
        "series_id",
        "series_code",
        "unit",
        unit_norm.alias("unit_norm"),
        periodicity_norm.alias("periodicity_norm"),
        F.lower(F.trim("publisher")).alias("publisher_norm"),
    )


def catalog_unit_profile(catalog: DataFrame, latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Each catalogue series' normalised labels beside the scale of its observed rates.

    ``latest`` holds one value per series and date (the merged observations).
    The median comes from ``percentile_approx``, whose memory per series is
    bounded however many dates a series holds.  ``rate_scale`` is 'annual'
    when the median exceeds 1 % a day, else 'daily'; ``unit_conflict`` marks
    series whose catalogue unit says otherwise (an annual series catalogued
    per day, or the reverse), the usual reason a series fails the daily range
    gate.  ``constant_zero`` marks series whose every value is 0.
    """
    observed = latest.where(~F.isnan("valor") & ~F.col("valor").isin(float("inf"), float("-inf"))).groupBy(
        "series_id"
    ).agg(
        F.count("valor").alias("observations"),
        F.percentile_approx("valor", 0.5, accuracy).alias("median_rate"),
        F.min("valor").alias("_min"),
        F.max("valor").alias("_max"),
    )
    scale = F.when(F.col("median_rate") > ANNUAL_SCALE_THRESHOLD, "annual").when(
        F.col("median_rate").isNotNull(), "daily"
    )
    expected = F.when(F.col("unit_norm") == "percent_per_day", "daily").when(
        F.col("unit_norm") == "percent_per_year", "annual"
    )
    return normalise_catalog_labels(catalog).join(observed, "series_id", "left").select(
        "series_id",
        "series_code",
        "unit",
        "unit_norm",
        "periodicity_norm",
        "publisher_norm",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "median_rate",
        scale.alias("rate_scale"),
        F.coalesce(expected != scale, F.lit(False)).alias("unit_conflict"),
        F.coalesce((F.col("_min") == 0) & (F.col("_max") == 0), F.lit(False)).alias("constant_zero"),
    )


def robust_rate_outliers(silver: DataFrame, around: int = 10, limit: float = 3.5) -> DataFrame:
    """Rates far from the median of their neighbourhood: the ``around`` observations before, the row and as many after.

    A rate is listed if 0.6745 times its distance from the median exceeds ``limit`` times the median distance
    (``desvio``).  The first and last ``around`` rows of a series are not judged: a lasting new rate cannot be told from an
    error there.  Each row holds its own small neighbourhood, so memory does not grow with the series.
    """
    size = 2 * around + 1
    near = Window.partitionBy("series_id").orderBy("data").rowsBetween(-around, around)
    seen = silver.select("series_id", "data", "valor", F.collect_list("valor").over(near).alias("near")).where(F.size("near") == size)
    # A constant neighbourhood needs no sorting.
    seen = seen.where(F.array_min("near") < F.array_max("near"))
    middle = around + 1
    seen = seen.withColumn("mediana", F.element_at(F.array_sort("near"), middle))
    distances = F.transform("near", lambda v: F.abs(v - F.col("mediana")))
    seen = seen.withColumn("desvio", F.element_at(F.array_sort(distances), middle))
    return seen.where(0.6745 * F.abs(F.col("valor") - F.col("mediana")) > limit * F.col("desvio")).drop("near")
