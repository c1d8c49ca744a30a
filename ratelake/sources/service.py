"""The statistics service read like a table: filters decide which addresses are asked."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.dates import day_first_date
from ratelake.operators.ingest import request_windows
from ratelake.sources.extract import Answer, http_get, land_windows
from ratelake.sources.payloads import parse_responses, payload_records


@dataclass
class ServiceRecords:
    records: DataFrame  # series_id, date_from, date_to, record_no, data, valor
    asked: int  # addresses whose window can hold a wanted record


def read_service(
    requests: DataFrame,
    base: str,
    path: str,
    fetch: Callable[[str, float], Answer] = http_get,
    series: list[int] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> ServiceRecords:
    """Records that the service has for the windows of ``requests``, of the given ``series`` and dated ``first`` to ``last``.

    Each window is an address, asked once however often it was requested, and only if its series and dates meet the filter; those that
    end before they start never are. Answers are landed at ``path``, and addresses answered there before are not fetched again. Records
    without a valid date, or dated outside their address's window, are left out. Windows that overlap each give their own records.
    """
    wanted = F.col("window_start") <= F.col("window_end")
    dated = F.col("date").between(F.col("window_start"), F.col("window_end"))
    if series is not None:
        wanted &= F.col("series_id").isin(series)
    if first is not None:
        wanted &= F.col("window_end") >= F.lit(first)
        dated &= F.col("date") >= F.lit(first)
    if last is not None:
        wanted &= F.col("window_start") <= F.lit(last)
        dated &= F.col("date") <= F.lit(last)
    address = ["series_id", "date_from", "date_to"]
    windows = request_windows(requests.groupBy(*address).agg(F.min("request_id").alias("request_id"))).where(wanted)
    answers = land_windows(windows, base, path, fetch).where("answered")
    answers = parse_responses(answers.select("request_id", "fetched_at", "http_status", "content_type", "body")).where("is_success")
    records = payload_records(answers).select("request_id", "record_no", day_first_date("data").alias("date"), "valor")
    records = records.join(windows, "request_id").where(dated).select(*address, "record_no", F.col("date").alias("data"), "valor")
    return ServiceRecords(records, windows.count())
