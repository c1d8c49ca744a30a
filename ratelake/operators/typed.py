"""Typing, cleaning and calendar enrichment of Bronze records (the Silver rows).

Dates are typed strictly (a malformed date is reported, never guessed) and
rates leniently (bad text becomes missing).  All steps are narrow projections
that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.errors import MissingColumnsError
from ratelake.functions.dates import date_status, day_first_date, weekday_label, year_month_label
from ratelake.functions.values import parse_rate

REQUIRED_COLUMNS = ("data", "valor")


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Reject stored records that lack the date or value column (case-sensitive).

    Runs no Spark job: it only inspects the schema.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def type_dates(records: DataFrame) -> DataFrame:
    """``(load_id, record_no, data_text, data, status)`` per distinct record.

    Rows repeated by a restarted append are exact copies, so a plain
    ``distinct`` (a hash aggregate) collapses them.
    """
    r = records.select("load_id", "record_no", "data").distinct()
    return r.select(
        "load_id",
        "record_no",
        F.col("data").alias("data_text"),
        day_first_date("data").alias("data"),
        date_status("data").alias("status"),
    )


def type_values(records: DataFrame) -> DataFrame:
    """``(load_id, record_no, valor_text, valor)`` per distinct record."""
    r = records.select("load_id", "record_no", "valor").distinct()
    return r.select("load_id", "record_no", F.col("valor").alias("valor_text"), parse_rate("valor").alias("valor"))


def type_records(records: DataFrame) -> DataFrame:
    """Add typed ``data``/``valor`` and ``data_status``, keeping the raw texts.

    Raw texts move to ``data_text`` and ``valor_text``; other columns stay.
    Records that were stored typed are returned as they are.
    """
    if "data_status" in records.columns:
        return records
    require_columns(records)
    parsed = records.withColumnsRenamed({"data": "data_text", "valor": "valor_text"}).withColumn("data", day_first_date("data_text"))
    return parsed.withColumns({"data_status": date_status("data_text", "data"), "valor": parse_rate("valor_text")})


def is_complete():
    """A record with a valid date and a numeric value."""
    return F.col("data").isNotNull() & F.col("valor").isNotNull()


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep records with both a valid date and a value; infinities stay."""
    return typed.where(is_complete())


def add_calendar(df: DataFrame, date_col: str = "data") -> DataFrame:
    """Append ``ano``, ``mes``, ``ano_mes`` and ``dia_semana``; other columns stay."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "ano": F.year(d),
            "mes": F.month(d),
            "ano_mes": year_month_label(d),
            "dia_semana": weekday_label(d),
        }
    )


SILVER_COLUMNS = ["series_id", "load_id", "record_no", "data", "valor", "ano", "mes", "ano_mes", "dia_semana"]


def silver_clean(current_records: DataFrame) -> DataFrame:
    """Complete records of the current loads with calendar attributes (ungated)."""
    return add_calendar(drop_incomplete(type_records(current_records))).select(*SILVER_COLUMNS)


def unparseable_values(current_records: DataFrame) -> DataFrame:
    """Quarantine of records dropped or rejected by typing, with the first reason."""
    t = type_records(current_records)
    reason = (
        F.when(F.col("data_status") == "malformed", F.lit("malformed_date"))
        .when(F.col("data_status") == "missing", F.lit("missing_date"))
        .when(F.col("valor").isNull(), F.lit("bad_value"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "series_id", "load_id", "record_no",
        F.col("data_text").alias("data"), F.col("valor_text").alias("valor"), "reason",
    )
