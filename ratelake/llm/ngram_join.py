"""Similarity join of documents on their word 5-grams, through a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets is at least ``LIKE`` percent. Documents
with equal sets are one entry from the start. The others are partitioned into groups of similar sets; the matrix
holds the union of each group's tokens. Counting the tokens that a query shares with a group's union bounds its
overlap with every member, and only groups whose bound suffices are opened, where whole sets are compared.

The matrix holds tokens of sketches, the ``SKETCH`` smallest shingle hashes of a set. Of the smallest hashes of
two sets' union, each lies in both with a probability equal to their similarity, so a bound far below ``LIKE``
excludes a linked pair with a chance below 1e-10, hardly more than that of equal hashes of different shingles.

A token that very many sets hold (a licence line, a passage quoted everywhere) says little, and joining on it
would make all pairs. Sets therefore meet on their less common tokens; common ones count as shared in the bound.
Sets made up largely of common tokens, as in a large family of near copies, form their own groups, led by the most
common token, and are compared group by group. Group sizes are bounded and queries of a group are dealt out in
chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.components import connected_components
from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import find_words, mix, text_slices

WIDTH = 5
LIKE = 75
#: Smallest hashes kept of each set.
SKETCH = 64
#: A token in more sets than this is common.
COMMON = 32
#: Chance to miss a linked pair for which the shares below are lowered when less than LIKE percent link.
MISS = 1e-10
#: Share of common tokens from which a set is compared in groups led by common tokens.
COMMON_SHARE = 0.4
#: Share of a query's sketch that a group must be able to cover.
BOUND_SHARE = 0.35
#: Shingles in a group, and queries compared with it in one task.
GROUP_SHINGLES = 200_000
QUERY_CHUNK = 4_096
#: A table of ids up to this many rows (16 MB) is broadcast instead of shuffling the documents.
BROADCAST_ROWS = 1_000_000


def safe_shares(like: int) -> tuple[float, float]:
    """``BOUND_SHARE`` and ``COMMON_SHARE``, lowered where links of ``like`` percent need it.

    Linked pairs share a binomial number of their ``SKETCH`` hashes; all but ``MISS`` of them share ``least`` or more.
    """
    if like >= LIKE:
        return BOUND_SHARE, COMMON_SHARE
    least, below, p = 0, 0.0, like / 100
    while (below := below + comb(SKETCH, least) * p**least * (1 - p) ** (SKETCH - least)) <= MISS:
        least += 1
    if not least:
        raise ValueError(f"sketches of {SKETCH} hashes are too small to find links of {like} percent")
    return min(BOUND_SHARE, least / SKETCH), min(COMMON_SHARE, (least - 0.5) / SKETCH)


def shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one shingle if it has fewer words, none without words."""
    words = find_words(batch.column("text"))
    values = words.windows(words.hashes(lower=True), width)
    count = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    return [np.unique(values[a : a + n]) for a, n in zip(words.first, count)]


def _sketches(width: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                sets = shingle_sets(batch, width)
                keys = [[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
                small = [s[:size].view(np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, small)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys[0], pa.int64()),
                        pa.array(keys[1], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(small))),
                    ],
                    ["doc_id", "n_shingles", "key1", "key2", "sketch"],
                )

    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                sets = [s.tobytes() for s in shingle_sets(batch, width)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


class _Group:
    """The members of an opened group: whose sets hold each shingle, and what is known to be connected."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.size = np.array(ids), np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], np.repeat(np.arange(len(ids)), self.size)[order]
        self.label = np.arange(len(ids))

    def links(self, query: int, shingles: np.ndarray, like: int) -> list[tuple[int, int]]:
        """One link from the query to each part of the group that it is similar to; those parts become one."""
        low, high = np.searchsorted(self.tokens, shingles, "left"), np.searchsorted(self.tokens, shingles, "right")
        found = high - low
        at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        both = np.bincount(self.owner[at], minlength=len(self.ids))
        similar = np.flatnonzero((100 * both >= like * (self.size + len(shingles) - both)) & (self.ids != query))
        if not len(similar):
            return []
        labels, first = np.unique(self.label[similar], return_index=True)
        own = np.flatnonzero(self.ids == query)
        self.label[np.isin(self.label, np.append(labels, self.label[own]))] = labels[0]
        return [(query, int(self.ids[k])) for k in similar[first]]


def _open_groups(like: int):
    """Compare queries with the members of their group; rows come sorted by group, its members first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group, ids, sets = None, None, [], []
        for batch in batches:
            links = []
            columns = (batch.column(c).to_pylist() for c in ("lead", "part", "chunk", "is_query", "id", "shingles"))
            for lead, part, chunk, is_query, doc, shingles in zip(*columns):
                if at != (lead, part, chunk):
                    at, group, ids, sets = (lead, part, chunk), None, [], []
                shingles = np.frombuffer(shingles, np.uint64)
                if not is_query:
                    ids.append(doc)
                    sets.append(shingles)
                elif ids:
                    group = group or _Group(ids, sets)
                    links += group.links(doc, shingles, like)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return run


def _grouped(tokens: DataFrame, sets: DataFrame, lead: str) -> DataFrame:
    """``id``, ``lead`` and ``part``: sets with the same leading token form a group, split to a bounded size."""
    led = sets.where(F.col(lead).isNotNull()).select("id", "n", "kept", "common", F.col(f"{lead}.token").alias("lead"))
    parts = led.groupBy("lead").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("parts"))
    return led.join(parts, "lead").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")


def similar_documents(
    docs: DataFrame, width: int = WIDTH, like: int = LIKE, scratch: Scratch | None = None
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of ``like`` percent Jaccard similarity or
    more, the document's own included. Words are compared without regard to the case of A-Z. A document with fewer
    than ``width`` words has its whole sequence as the one shingle; one without words, or with a null text, has
    none and links with nothing. A ``like`` too low for the sketches is refused. Repeated rows give repeated result rows with the same component.
    """
    bound_share, common_share = safe_shares(like)
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = scratch.write(
        docs.mapInArrow(
            _sketches(width, SKETCH), "doc_id long, n_shingles long, key1 long, key2 long, sketch array<long>"
        ),
        "profile",
    )
    first = scratch.write(
        profile.where("n_shingles > 0").groupBy("n_shingles", "key1", "key2").agg(F.min("doc_id").alias("id")), "first"
    )
    sketches = profile.join(first.select("id"), profile.doc_id == F.col("id"), "left_semi")
    tokens = sketches.select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.size("sketch").alias("kept"), F.explode("sketch").alias("token")
    )
    tokens = scratch.write(
        tokens.join(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "token"), "tokens"
    )

    common = F.col("sets") > COMMON
    as_lead = F.struct("sets", "token")
    sets = scratch.write(
        tokens.groupBy("id", "n", "kept").agg(
            F.count_if(common).alias("common"),
            F.max(F.when(~common, as_lead)).alias("rare_lead"),
            F.max(F.when(common, as_lead)).alias("common_lead"),
        ),
        "sets",
    )
    rare = tokens.where(~common).select("id", "token")
    small = _grouped(tokens, sets, "rare_lead")
    matrix = rare.join(small, "id").select("token", "lead", "part").distinct()
    queries = rare.join(sets.select("id", "kept", F.col("common").alias("free")), "id")
    routes = (
        queries.join(matrix, "token")
        .groupBy("id", "lead", "part")
        .agg(F.count("*").alias("shared"), F.first("kept").alias("kept"), F.first("free").alias("free"))
        .where(F.col("shared") + F.col("free") >= bound_share * F.col("kept"))
        .select(F.lit(False).alias("dense"), "lead", "part", "id")
    )

    dense_sets = sets.where(F.col("common") > common_share * F.col("kept"))
    dense = scratch.write(_grouped(tokens, dense_sets, "common_lead"), "dense")
    unions = (
        tokens.select("id", "token")
        .join(dense, "id")
        .groupBy("token", "lead", "part")
        .agg(F.min("kept").alias("kept"))
    )
    least = dense.groupBy("lead", "part").agg(F.min("kept").alias("least"))
    other = unions.select("token", F.col("lead").alias("to_lead"), F.col("part").alias("to_part"))
    bound = (
        unions.join(other, "token")
        .groupBy("lead", "part", "to_lead", "to_part")
        .agg(F.count("*").alias("shared"))
        .join(least, ["lead", "part"])
        .where(F.col("shared") >= bound_share * F.col("least"))
    )
    routes = routes.union(
        dense.join(bound, ["lead", "part"]).select(F.lit(True), F.col("to_lead"), F.col("to_part"), "id")
    )
    members = small.select(F.lit(False).alias("dense"), "lead", "part", "id").union(
        dense.select(F.lit(True), "lead", "part", "id")
    )
    routes = scratch.write(routes, "routes")
    asked = routes.groupBy("dense", "lead", "part").agg(F.count("*").alias("queries"))
    chunks = F.ceil(F.col("queries") / QUERY_CHUNK).cast("int")
    # A group that only its one member asks for has nothing to compare.
    opened = members.join(asked.where("queries > 1").select("dense", "lead", "part", chunks.alias("chunks")), ["dense", "lead", "part"])
    visits = scratch.write(
        opened.select("dense", "lead", "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(False).alias("is_query"), "id").union(
            routes.join(asked.where("queries > 1"), ["dense", "lead", "part"]).select(
                "dense", "lead", "part", F.pmod(F.xxhash64("id"), chunks).cast("int"), F.lit(True), "id"
            )
        ),
        "visits",
    )
    compared = visits.select("id").distinct()
    if visits.count() <= BROADCAST_ROWS:
        visits, compared = F.broadcast(visits), F.broadcast(compared)
    whole = docs.join(compared, docs.doc_id == compared.id, "left_semi").mapInArrow(
        _whole_sets(width), "id long, shingles binary"
    )
    place = ["dense", "lead", "part", "chunk"]
    links = (
        whole.join(visits, "id")
        .repartition(*place)
        .sortWithinPartitions(*place, "is_query", "id")
        .select("lead", "part", "chunk", "is_query", "id", "shingles")
        .mapInArrow(_open_groups(like), "a long, b long")
    )
    joined = connected_components(links, scratch)
    scratch.drop("tokens", "sets", "dense", "routes", "visits")
    labels = first.join(joined, "id", "left").select(
        "n_shingles", "key1", "key2", F.coalesce("component", "id").alias("component_id")
    )
    return profile.join(labels, ["n_shingles", "key1", "key2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return similar_documents(read_documents(spark, root))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the document with the smallest ``doc_id`` stays.

    Of rows with equal ``doc_id`` and text, one stays. Rows of one ``doc_id`` with different texts stay or go together.
    """
    scratch = Scratch(docs.sparkSession)
    dropped = similar_documents(docs, scratch=scratch).where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs.doc_id == dropped.dropped_id, "left_anti")
    key = F.xxhash64(docs.doc_id, docs.text)
    repeated = scratch.write(docs.groupBy(key.alias("repeated")).agg(F.count("*").alias("rows")).where("rows > 1").select("repeated"), "repeated")
    if repeated.isEmpty():
        return kept
    # Only repeated rows are compared by their texts.
    again = kept.join(repeated, key == repeated.repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, key == repeated.repeated, "left_anti").union(again)
