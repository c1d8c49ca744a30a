"""Where layers live and how they are written.

Layer tables are Parquet datasets partitioned by year (``ano``) and
``series_bucket``, a hash of ``series_id`` into a fixed number of buckets: a
million series make that many well-sized files a year, not a million folders
of tiny ones, and a reader of one year lists and opens only that year's.

A gated write replaces whole series.  It compares what it brings with what is
stored and rewrites only the partitions in which a series changed, with the
previous rows of every other series there.  So a series that fails a gate keeps
its previous output exactly, and a rerun that changes nothing writes nothing.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SILVER_SCHEMA = (
    "series_id bigint, data date, valor double, ano int, mes int, ano_mes string, dia_semana string, "
    "series_bucket int"
)
MONTHLY_SCHEMA = (
    "series_id bigint, ano_mes string, media_diaria_mensal double, taxa_acumulada_mensal double, "
    "dias_uteis bigint, data_inicio date, data_fim date, variacao_mensal_pp double, is_base_month boolean, "
    "ano int, series_bucket int"
)
ANNUAL_SCHEMA = (
    "series_id bigint, ano int, media_diaria_anual double, taxa_acumulada_anual double, dias_uteis bigint, "
    "series_bucket int"
)

HISTORY_SCHEMA = (
    "series_id bigint, data date, valor double, load_id bigint, loaded_at timestamp, ano int, series_bucket int"
)

# Buckets of series_id in each year of a layer table.  A layer holds one row per
# series and date at most, so buckets stay balanced whatever share of the raw log a
# series has.
SERIES_BUCKETS = 16


@dataclass(frozen=True)
class LayerStore:
    """Paths of every table a run reads or writes, under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze/observations")

    @property
    def landed(self) -> str:
        return self.path("landed/answers")

    @property
    def quarantine(self) -> str:
        return self.path("bronze/quarantine")

    @property
    def ingest_audit(self) -> str:
        return self.path("bronze/ingest_audit")

    @property
    def archive(self) -> str:
        """Loads taken out of the Bronze log."""
        return self.path("bronze/archive")

    @property
    def silver(self) -> str:
        return self.path("silver/daily")

    @property
    def history(self) -> str:
        """The latest value of each series and date, with the load that brought it."""
        return self.path("silver/history")

    @property
    def all_months(self) -> str:
        """Monthly rates of all series with a history, published or not."""
        return self.path("gold/all_months")

    @property
    def all_years(self) -> str:
        return self.path("gold/all_years")

    @property
    def silver_report(self) -> str:
        return self.path("silver/quality_report")

    @property
    def silver_verdict(self) -> str:
        return self.path("silver/verdict")

    @property
    def silver_rejects(self) -> str:
        return self.path("silver/rejected_records")

    @property
    def gold_monthly(self) -> str:
        return self.path("gold/monthly")

    @property
    def gold_annual(self) -> str:
        return self.path("gold/annual")

    @property
    def gold_report(self) -> str:
        return self.path("gold/quality_report")

    @property
    def gold_verdict(self) -> str:
        return self.path("gold/verdict")

    def staging(self, name: str) -> str:
        """A fresh folder for one run's intermediate table."""
        return self.path(f"_staging/{name}-{uuid.uuid4().hex}")


class Staging:
    """Intermediate tables of one run, each written once and read again, until the run clears them."""

    def __init__(self, spark: SparkSession, store: LayerStore):
        self._spark = spark
        self._store = store
        self._made: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = self._store.staging(name)
        self._made.append(path)
        df.write.parquet(path)
        return self._spark.read.parquet(path)

    def clear(self) -> None:
        """Delete the tables that this object wrote."""
        while self._made:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session without one is refused: executors do not see each other's disks.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    return d


def new_run_store(spark: SparkSession, name: str) -> LayerStore:
    """A layer store in a fresh folder under the shared root, for one run."""
    root = shared_root(spark)
    if "://" not in root and not root.startswith("/"):
        root = os.path.abspath(root)
    return LayerStore(f"{root.rstrip('/')}/ratelake-runs/{name}-{uuid.uuid4().hex[:12]}")


def series_bucket(buckets: int = SERIES_BUCKETS) -> Column:
    """Bucket of ``series_id`` in a layer table."""
    return F.pmod(F.xxhash64("series_id"), F.lit(buckets)).cast("int")


def read_layer(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A layer table, without its bucket column; empty if it was never written."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema).drop("series_bucket")
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(_is_filled(rows)).drop("series_bucket")


def _is_filled(rows: DataFrame) -> Column:
    """False for the rows that only keep a partition in place after its last series left.

    Only the key and the partition columns of those are set.
    """
    first = next(c for c in rows.columns if c not in ("series_id", "ano", "series_bucket"))
    return F.col(first).isNotNull()


def _write_partitions(rows: DataFrame, path: str, order: list[str]) -> None:
    # By range: a partition may spread over several tasks, a series never does.
    place = ["ano", "series_bucket", "series_id"]
    (
        rows.repartitionByRange(*place)
        .sortWithinPartitions(*place, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ano", "series_bucket")
        .parquet(path)
    )


def overwrite_series(
    df: DataFrame,
    path: str,
    order: list[str],
    written: DataFrame,
    staging: Staging,
    buckets: int = SERIES_BUCKETS,
    staged: bool = False,
) -> int:
    """Replace all rows of the ``written`` series by ``df``, which has a column ``ano``; return the partitions written.

    Every other series keeps its rows.  New rows are staged and compared with the stored ones by series and year.
    Only partitions where a series differs are rebuilt: staged, because a table cannot be overwritten while it is
    being read, then swapped in with dynamic partition overwrite.  That never removes a partition, so a series that
    leaves a year leaves a row without values there, which readers skip.  The first write of a table goes straight
    to it.  Rows are sorted by series and ``order`` inside each partition.  ``staged`` tells that ``df`` is a plain
    selection from a staged table, which is then read in place of another copy.
    """
    spark = df.sparkSession
    rows = df.withColumn("series_bucket", series_bucket(buckets))
    if not table_exists(spark, path):
        _write_partitions(rows, path, order)
        return -1
    rows = rows if staged else staging.write(rows, "rows")
    stored = spark.read.schema(rows.schema).parquet(path)
    stored = stored.where(_is_filled(stored))
    series = written.select("series_id").distinct()
    place = ["ano", "series_bucket", "series_id"]

    def content(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(*place).agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias(name))

    own = stored.join(series, "series_id", "left_semi")
    changed = content(rows, "new").join(content(own, "old"), place, "full").where(~F.col("new").eqNullSafe(F.col("old")))
    changed = staging.write(changed, "changed")
    # Years times buckets at most.
    touched = changed.groupBy("ano").agg(F.collect_set("series_bucket").alias("buckets")).collect()
    if not touched:
        return 0
    where = F.lit(False)
    for r in touched:
        where |= (F.col("ano") == r.ano) & F.col("series_bucket").isin(r.buckets)
    left = changed.where("new IS NULL").select(*place)
    rebuilt = rows.where(where).unionByName(stored.where(where).join(series, "series_id", "left_anti"))
    _write_partitions(staging.write(rebuilt.unionByName(left, allowMissingColumns=True), "rebuilt"), path, order)
    return sum(len(r.buckets) for r in touched)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Has a table been written to ``path``?  Errors other than a missing or empty folder are raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and any(not s.getPath().getName().startswith(("_", ".")) for s in files.listStatus(folder))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a whole table (reports, staging and append-only logs)."""
    df.write.mode(mode).parquet(path)
