"""Monthly statements of balances that earn a daily rate on the updated balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.dates import year_month_label
from ratelake.functions.rates import growth_factor


def daily_growth(rates: DataFrame) -> DataFrame:
    """Growth since the first rate for each calendar day up to the end of the last rate's month: ``data``, ``growth``, ``has_rate``.

    ``rates`` has one ``valor`` (percent) per ``data``. The result has one row per calendar day, so it stays small whatever the
    number of accounts.
    """
    days = rates.agg(F.min("data").alias("first"), F.last_day(F.max("data")).alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("data"))
    factor = F.coalesce(growth_factor("valor"), F.lit(1.0))
    return days.join(rates.select("data", "valor"), "data", "left").select(
        "data", F.product(factor).over(Window.orderBy("data")).alias("growth"), F.col("valor").isNotNull().alias("has_rate")
    )


def balance_statements(ledger: DataFrame, rates: DataFrame, account: str = "account") -> DataFrame:
    """One row per account and month, from the month of its first entry to that of the last rate.

    ``ledger`` holds an ``amount`` booked to ``account`` on ``data``. On each date with a rate the whole balance grows by it,
    earlier interest included; an entry first grows on the next such date after its own. Entries after the last month are left out.

    An entry is worth ``amount / growth`` units of the first day, and a balance is its units times the growth so far. Units add up, so
    entries are summed per month before they are shuffled, and no balance has to be carried from day to day.
    """
    days = daily_growth(rates)
    month = F.trunc("data", "MM").alias("month")
    ends = days.groupBy(month).agg(F.max_by("growth", "data").alias("end_growth"), F.max("has_rate").alias("has_rate"))
    ends = ends.withColumn("start_growth", F.lag("end_growth", 1, 1.0).over(Window.orderBy("month")))
    last_month = days.agg(F.trunc(F.max("data"), "MM")).scalar()

    # Both tables hold a row per day or month of the calendar at most, so they can be sent to every task.
    entries = ledger.join(F.broadcast(days), "data", "left").withColumn("units", F.col("amount") / F.coalesce("growth", F.lit(1.0)))
    booked = entries.groupBy(account, month).agg(F.sum("amount").alias("debits"), F.sum("units").alias("units"))
    booked = booked.withColumn("last_month", last_month).where("month <= last_month")
    in_order = Window.partitionBy(account).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("last_month"))
    booked = booked.withColumns({"total": F.sum("units").over(in_order), "until": until})
    months = booked.withColumn("booked_in", F.col("month")).withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    )
    new = F.col("month") == F.col("booked_in")
    one = F.lit(1.0)
    return (
        months.join(F.broadcast(ends), "month", "left")
        .withColumns(
            {
                "debits": F.when(new, F.col("debits")).otherwise(0.0),
                "opening": (F.col("total") - F.when(new, F.col("units")).otherwise(0.0)) * F.coalesce("start_growth", one),
            }
        )
        .withColumn("opening", F.when(new & (F.col("total") == F.col("units")), 0.0).otherwise(F.col("opening")))
        .withColumn(
            "interest",
            F.when(F.col("has_rate"), F.col("total") * F.col("end_growth") - F.col("opening") - F.col("debits")).otherwise(0.0),
        )
        .select(
            account, year_month_label("month").alias("ano_mes"), "opening", "debits", "interest",
            (F.col("opening") + F.col("debits") + F.col("interest")).alias("closing"),
        )
    )
