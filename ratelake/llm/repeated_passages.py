"""Remove passages that an earlier document, or an earlier place in the same one, already has.

Each document is cut into non-overlapping reference blocks of ``BLOCK`` words. Wherever a run of ``PASSAGE`` words
repeats, the run holds one whole reference block of its other occurrence, at some offset. So the blocks are
indexed, every rolling window of ``BLOCK`` words probes the index, and only runs with a hit are compared by their
own hash and extended to the full repeat.

The index is a Bloom filter of at most ``2 * MOST_SEGMENTS`` segments of 128 KB. It only spares work: a false hit
is a run that then proves unique, and a fuller filter lets more of those through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import find_words, mix, text_slices

PASSAGE = 20
#: Of 2 * BLOCK - 1 words or more, one aligned block always lies within a passage.
BLOCK = 10
SEGMENT_BITS = 20
SEGMENT_HASHES = 60_000
MOST_SEGMENTS = 512
#: Repeats up to this size are sent to the documents; beyond it, both are shuffled.
BROADCAST_BYTES = 64_000_000


def _slots(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Segment of each hash and its three bits there."""
    low = np.uint64((1 << SEGMENT_BITS) - 1)
    bits = [hashes & low, (hashes >> np.uint64(SEGMENT_BITS)) & low, mix(hashes) & low]
    return ((hashes >> np.uint64(44)) % np.uint64(segments)).astype(np.int64), [b.astype(np.int64) for b in bits]


def _held(table: np.ndarray, segment: np.ndarray, bits: list[np.ndarray]) -> np.ndarray:
    found = np.ones(len(segment), bool)
    for b in bits:
        found &= (table[segment, b >> 3] >> (b & 7).astype(np.uint8)) & 1 == 1
    return found


def _reference_blocks(segments: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words = find_words(batch.column("text"))
                hashes = words.windows(words.hashes(), BLOCK)
                place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
                left = np.repeat(words.counts, words.counts) - place
                blocks, count = np.unique(hashes[(place % BLOCK == 0) & (left >= BLOCK)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_slots(blocks, segments)[0], pa.int32()), pa.array(blocks.view(np.int64)), pa.array(count > 1)],
                    ["segment", "block", "again"],
                )

    return run


def _fill_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the blocks seen, and of those seen more than once, for each segment in this partition."""
    size = 1 << (SEGMENT_BITS - 3)
    filled: dict[int, np.ndarray] = {}
    for batch in batches:
        segment = batch.column("segment").to_numpy()
        block = batch.column("block").to_numpy().view(np.uint64)
        again = batch.column("again").to_numpy(zero_copy_only=False)
        for s in np.unique(segment):
            seen = filled.setdefault(int(s), np.zeros((2, size), np.uint8))
            mine = segment == s
            values, first, count = np.unique(block[mine], return_index=True, return_counts=True)
            at, bits = _slots(values, 1)
            twice = (count > 1) | _held(seen[:1], at, bits)
            twice |= np.isin(values, block[mine & again])
            for b in bits:
                np.bitwise_or.at(seen[1], b[twice] >> 3, np.left_shift(1, b[twice] & 7).astype(np.uint8))
                np.bitwise_or.at(seen[0], b >> 3, np.left_shift(1, b & 7).astype(np.uint8))
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(filled), pa.int32()), *(pa.array([t[k].tobytes() for t in filled.values()], pa.binary()) for k in (0, 1))],
        ["segment", "once", "twice"],
    )


def _probe(index, segments: int):
    """Runs of ``PASSAGE`` words that hold a block of another place, once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = index.value
        for whole in batches:
            for batch in text_slices(whole):
                words = find_words(batch.column("text"))
                own = words.hashes()
                place = np.arange(len(own)) - np.repeat(words.first[:-1], words.counts)
                left = np.repeat(words.counts, words.counts) - place
                segment, bits = _slots(words.windows(own, BLOCK), segments)
                hit = np.where(place % BLOCK == 0, _held(twice, segment, bits), _held(once, segment, bits)) & (left >= BLOCK)
                hits = np.concatenate([[0], np.cumsum(hit)])
                start = np.flatnonzero(left >= PASSAGE)
                start = start[hits[start + BLOCK] > hits[start]]
                run_hash = words.windows(own, PASSAGE)[start]
                doc = np.repeat(np.arange(len(words.counts)), words.counts)[start]
                order = np.lexsort((start, run_hash, doc))
                again = np.zeros(len(start), bool)
                again[order[1:]] = (np.diff(run_hash[order]) == 0) & (np.diff(doc[order]) == 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(doc)),
                        pa.array(place[start], pa.int32()),
                        pa.array(run_hash.view(np.int64)),
                        pa.array(again),
                    ],
                    ["doc_id", "start", "run", "again"],
                )

    return run


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping runs of a document as maximal repeats: first word and end of each, as 32-bit numbers."""
    for batch in batches:
        repeats = []
        for starts in batch.column("starts"):
            at = np.unique(starts.values.to_numpy())
            cut = np.flatnonzero(np.diff(at) > PASSAGE)
            repeats.append(np.column_stack([at[np.append(0, cut + 1)], at[np.append(cut, -1)] + PASSAGE]).astype("<i4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(repeats, pa.binary())], ["repeat_id", "repeats"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch.column("text"), batch.column("repeats").to_pylist()):
            words = (text.as_py() or b"").split()
            kept, at = [], 0
            for first, end in np.frombuffer(repeats or b"", "<i4").reshape(-1, 2).tolist():
                kept += words[at:first]
                at = end
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        count, removed, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space, as UTF-8 bytes.

    Removed is every word in a run of ``PASSAGE`` words that also starts earlier: in a document with a smaller
    ``doc_id`` or before in the same one. Runs are judged on the input, so each passage stays where it is first.
    A document with fewer words keeps them all; a null text has none. Rows that repeat a ``doc_id`` count as one
    document and keep the same words.
    """
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string").alias("text"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = int(min(MOST_SEGMENTS, letters / 5 / BLOCK // SEGMENT_HASHES + 1))
    filled = (
        docs.mapInArrow(_reference_blocks(segments), "segment int, block long, again boolean")
        .repartition("segment")
        .mapInArrow(_fill_segments, "segment int, once binary, twice binary")
    )
    index = np.zeros((2, segments, 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in filled.toLocalIterator():
        index[0, row.segment], index[1, row.segment] = (np.frombuffer(b, np.uint8) for b in (row.once, row.twice))
    # Probed twice, which costs less than keeping all runs.
    runs = docs.mapInArrow(
        _probe(spark.sparkContext.broadcast(index), segments), "doc_id long, start int, run long, again boolean"
    )
    first = runs.where("not again").groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Runs that repeat within their document are removed in any case; a key of their own spreads them over all tasks.
    spread = F.when(F.col("again"), F.xxhash64("doc_id", "start")).otherwise(F.col("run"))
    repeats = scratch.write(
        runs.withColumn("run", spread).join(first.where("first_id < last_id"), "run", "left")
        .where("again or doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
        .mapInArrow(_merge_runs, "repeat_id long, repeats binary"),
        "repeats",
    )
    size = repeats.agg(F.sum(F.length("repeats") + 40)).first()[0] or 0
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(repeats) if size <= BROADCAST_BYTES else repeats, F.col("doc_id") == F.col("repeat_id"), "left")
        .mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept binary")
    )


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a hash of the kept words."""
    cleaned = remove_repeated_passages(read_documents(spark, root))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
