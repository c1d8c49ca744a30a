"""Access to the landed tables and stored layers, by name under a root path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

BRONZE_SCHEMA = (
    "series_id bigint, load_id bigint, record_no int, data string, valor string, loaded_at timestamp"
)

REQUESTS_SCHEMA = (
    "series_id bigint, date_from string, date_to string, request_id bigint, requested_at timestamp, run_id string, attempt int"
)


@dataclass
class RateTables:
    """The tables of a landing zone, each ``<root>/<name>.parquet``.

    ``rate_series`` is the series catalogue, ``fetch_requests`` the request log,
    ``fetch_responses`` the raw responses not loaded yet and
    ``bronze_observations`` the append-only log of loaded records, and
    ``bronze_records`` that of a second feed, stored with the fields it came with.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_layer(self.spark, f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def catalog(self) -> DataFrame:
        return self.table("rate_series")

    @property
    def requests(self) -> DataFrame:
        return self.table("fetch_requests")

    @property
    def responses(self) -> DataFrame:
        return self.table("fetch_responses")

    @property
    def bronze(self) -> DataFrame:
        return self.table("bronze_observations")

    @property
    def records(self) -> DataFrame:
        return self.table("bronze_records")


def read_layer(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a stored table; a missing path raises ``FileNotFoundError``."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
