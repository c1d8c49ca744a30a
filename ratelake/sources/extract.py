"""Parallel windowed extract from the statistics service, landed before anything else reads it.

Each request asks for ``<base with {series}>?formato=json&dataInicial=<from>&dataFinal=<to>``.  Retries and
reloads of a window share that address, which is fetched once.  Addresses are spread over tasks, and each
task fetches its share one by one (``mapInPandas``): per-address network I/O is the one step that cannot be a
built-in expression.  Answers are written to shared storage as they came, error answers and failed attempts
included, so whatever checks or loads them afterwards sees the same bodies without asking again.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.ingest import request_urls
from ratelake.plans.layers import table_exists

# Executors receive this module by value, so they need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_SCHEMA = (
    "url string, fetched_at timestamp, http_status int, content_type string, body string, failure string"
)
# Answers handed on together; a body can be long, so a task holds few of them.
ANSWERS_PER_GROUP = 16


class Answer(NamedTuple):
    """What the service said: ``failure`` is the reason where there was no answer at all."""

    http_status: int | None
    content_type: str | None
    body: str | None
    failure: str | None = None


def http_get(url: str, timeout: float) -> Answer:
    """One GET; an error status is an answer, a timeout or refused connection is a failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return Answer(response.status, response.headers.get("Content-Type"), response.read().decode("utf-8", "replace"))
    except urllib.error.HTTPError as error:
        return Answer(error.code, error.headers.get("Content-Type"), error.read().decode("utf-8", "replace"))
    except OSError as error:
        return Answer(None, None, None, f"{type(error).__name__}: {error}")


def fetch_addresses(
    urls: DataFrame, fetch: Callable[[str, float], Answer] = http_get, timeout: float = 30.0, tasks: int | None = None
) -> DataFrame:
    """The answer to each ``url``, as ``LANDED_SCHEMA``.  Every action on the result fetches again: land it.

    ``tasks`` sets how many tasks share the addresses (default: the session's shuffle partitions), which
    bounds the concurrent load on the service.
    """

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["url", "fetched_at", "http_status", "content_type", "body", "failure"]
        for batch in batches:
            for at in range(0, len(batch), ANSWERS_PER_GROUP):
                rows = [(u, dt.datetime.now(dt.timezone.utc), *fetch(u, timeout)) for u in batch["url"][at : at + ANSWERS_PER_GROUP]]
                yield pd.DataFrame(rows, columns=columns).astype({"http_status": "Int32"})

    urls = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return (urls.repartition(tasks, "url") if tasks else urls.repartition("url")).mapInPandas(answers, LANDED_SCHEMA)


def land_windows(
    requests: DataFrame,
    base: str,
    path: str,
    fetch: Callable[[str, float], Answer] = http_get,
    timeout: float = 30.0,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch the windows of ``requests`` that ``path`` holds no answer for, append the answers there, and return all.

    Returns one row per request: ``request_id``, ``series_id``, ``answered``, and the columns of the landed
    answer.  An attempt that failed is landed with its reason and tried again by the next run.
    """
    spark = requests.sparkSession
    addresses = request_urls(requests, base).distinct()
    wanted = addresses.select("url")
    if table_exists(spark, path):
        landed = spark.read.schema(LANDED_SCHEMA).parquet(path)
        wanted = wanted.join(landed.where("failure IS NULL").select("url"), "url", "left_anti")
    fetch_addresses(wanted, fetch, timeout, tasks).write.mode("append").parquet(path)

    landed = spark.read.schema(LANDED_SCHEMA).parquet(path)
    # Only failed attempts can repeat: those before an answer go, and the latest one stands for an unanswered address.
    last = landed.groupBy("url").agg(F.max(F.struct(F.col("failure").isNull().alias("ok"), "fetched_at")).alias("last"))
    landed = landed.join(last, "url").where(
        (F.col("failure").isNull() == F.col("last.ok")) & (F.col("fetched_at") == F.col("last.fetched_at"))
    )
    return (
        requests.select("request_id", "series_id").distinct()
        .join(addresses, "request_id")
        .join(landed.drop("last"), "url", "left")
        .withColumn("answered", F.col("fetched_at").isNotNull() & F.col("failure").isNull())
        .select("request_id", "series_id", "answered", "url", "fetched_at", "http_status", "content_type", "body", "failure")
    )
