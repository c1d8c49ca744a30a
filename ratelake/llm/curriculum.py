"""Mix sources to target shares along a curriculum that shifts between them during training.

Every source has a target number of words and a schedule: the rate at which training asks for its words at each
time from 0 to 1. The integral of the schedule is the source's cumulative demand. A word at offset ``u`` of the
source's stream is due when that demand reaches ``u``, so inverting it gives each document its training position,
and sorting all documents by position, in ranges, gives the training order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.ranking import total_before
from ratelake.llm.storage import Scratch, free_name, read_documents

#: Weights of the sources in their order, repeated.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MOST_PASSES = 3
#: Change of a source's rate over the training: it runs from ``1 - slope`` to ``1 + slope`` times its mean.
SLOPES = (-0.5, 0.0, 0.5)


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words to take of each source: the total shared by weight, no source above ``most`` times its size.

    Sources are weighted in the order of their code points, null last. What a source can't take is shared again
    among the others by weight until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(t.split()) if t else 0 for t in (x.as_py() for x in batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"]
        )


def mix_sources(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """How much of each document the mix takes, and when.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted) and ``positions`` (training time of each pass, empty if the document isn't taken). A source is read
    through as often as its target allows; the last pass ends inside a document when the target is reached. A null
    source is a source of its own. Documents without words, null texts included, take nothing. Repeated rows are
    documents of their own. The order within a source follows a hash of ``doc_id``, so reruns agree.

    One row per source comes to the driver.
    """
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    # Binary text: bytes are split at exactly the six ASCII white-space characters.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    sizes = scratch.write(texts.mapInArrow(_count_words, "doc_id long, source string, size long"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    target = source_targets({r.source: r["size"] for r in totals})
    order = sorted(target, key=lambda s: (s is None, s or ""))
    size_of = {r.source: r["size"] for r in totals}
    plan = spark.createDataFrame(
        [(k, s, size_of[s], target[s], SLOPES[k % len(SLOPES)]) for k, s in enumerate(order)],
        "source_no int, of_source string, source_size long, target double, slope double",
    )
    placed = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source")))
    placed = total_before(placed, "source_no", F.col("size"), F.col("doc_id"), sum(r.rows for r in totals))

    size, target_words = F.col("size"), F.round("target").cast("long")
    offsets = F.transform(
        F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), lambda k: k.cast("long") * F.col("source_size") + F.col("before")
    )
    offsets = F.filter(offsets, lambda at: (at < F.col("target_words")) & (F.col("size") > 0))

    def due(at):
        u, s = at / F.col("target"), F.col("slope")
        return F.when(s == 0, u).otherwise((s - 1 + F.sqrt((1 - s) * (1 - s) + 4 * s * u)) / (2 * s))

    return (
        placed.withColumn("target_words", target_words)
        .withColumn("offsets", offsets)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.aggregate(
                "offsets", F.lit(0).cast("long"), lambda sum_, at: sum_ + F.least(size, F.col("target_words") - at)
            ).alias("taken"),
            F.transform("offsets", due).alias("positions"),
        )
    )


def _by_position(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` range-sorted by the columns of ``order``, which are dropped."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)


def curriculum_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it, in training order.

    A document stands where its first pass is due; those that the mix doesn't take come at the end.
    """
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(1.0))
    return _by_position(mix_sources(read_documents(spark, root)).withColumns({"_position": first, "_id": F.col("doc_id")}), "_position", "_id")


def in_training_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` repeated or left out as the mix asks, range-sorted by training position.

    A document that the last pass reaches comes whole, so a source exceeds its target by less than one document.
    Documents without words stay, at the end.
    """
    mixed = mix_sources(docs).groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("positions").alias("_positions"))
    of, position = free_name(docs, "of"), free_name(docs, "position")
    plan = mixed.select(
        F.col("doc_id").alias(of),
        F.explode(F.when(F.col("_size") == 0, F.array(F.lit(1.0))).otherwise(F.col("_positions"))).alias(position),
    )
    return _by_position(docs.join(plan, docs.doc_id.eqNullSafe(F.col(of))), position, of)
