"""Fingerprints of documents that add up: a homomorphic hash of the multiset of their paragraphs.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors modulo
powers of two. The order of paragraphs doesn't matter, and a fingerprint can be updated by adding or subtracting
the vector of a paragraph that is inserted or deleted.

Line breaks separate paragraphs and belong to none. They are counted in a vector of their own, which also tells how
many paragraphs are empty. So texts have equal fingerprints when their lines are the same in any order.

The vector has two parts. ``EXACT`` lanes hold random 64-bit numbers: sums that are equal mean, but for an
infinitesimal chance, equal multisets. ``SIGNS`` lanes hold +1 or -1 modulo 2**32: the cosine of two such sums
estimates how much the multisets have in common, to about 1 / sqrt(SIGNS).

For the signs, long paragraphs are cut further after words whose hash is a multiple of ``PHRASE``, so a text with few line
breaks has parts too, and the same words are cut alike everywhere. The exact part takes paragraphs whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.storage import read_documents
from ratelake.llm.words import find_words, mix, multipliers, text_bytes, text_slices

EXACT = 4
SIGNS = 128
PHRASE = 8
#: Text bytes in one range of documents.
RANGE_BYTES = 32_000_000
#: What a line break adds to the exact lanes. It adds no signs, or texts with many lines would all be alike.
_BREAK = np.random.default_rng(7_044).integers(1, 2**63, EXACT, dtype=np.uint64) | np.uint64(1)
_SEEDS = np.random.default_rng(7_043).integers(1, 2**63, EXACT + SIGNS // 64, dtype=np.uint64)


def exact_vectors(hashes: np.ndarray) -> np.ndarray:
    """A vector of 64-bit numbers for each hash."""
    return mix(hashes[:, None] ^ _SEEDS[:EXACT])


def sign_vectors(hashes: np.ndarray) -> np.ndarray:
    """A vector of signs for each hash."""
    return np.unpackbits(mix(hashes[:, None] ^ _SEEDS[EXACT:]).view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _hashes(body: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next, line breaks left out."""
    place = np.arange(len(body)) - np.repeat(starts, np.diff(np.append(starts, len(body))))
    value = (body.astype(np.uint64) + np.uint64(1)) * multipliers(int(place.max()) + 1)[place]
    value[body == 10] = 0
    return mix(np.add.reduceat(value, starts))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``EXACT`` + ``SIGNS`` / 2 unsigned 64-bit numbers for each text; a null text counts as empty."""
    at, data = text_bytes(texts)
    words = find_words(texts)
    out = np.zeros((len(texts), EXACT), np.uint64), np.zeros((len(texts), SIGNS), np.int32)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        body = data[at[0] : at[-1]]
        lines = np.unique(np.concatenate([at, np.flatnonzero(body == 10) + at[0] + 1]))
        # A cut comes before the word that follows one in the same line, so white space stays with the part before it.
        cut = np.flatnonzero(words.hashes()[:-1] % np.uint64(PHRASE) == 0)
        cut = cut[np.searchsorted(lines, words.end[cut]) == np.searchsorted(lines, words.start[cut + 1], "right")]
        lines = lines[lines < at[-1]]
        starts = np.unique(np.concatenate([lines, words.start[cut + 1]]))
        exact, signs = exact_vectors(_hashes(body, lines - at[0])), sign_vectors(_hashes(body, starts - at[0]))
        for vectors, begin in ((exact, lines), (signs, starts)):
            vectors[(data[begin] == 10)] = 0
        exact[data[np.append(lines[1:], at[-1]) - 1] == 10] += _BREAK
        out[0][filled] = np.add.reduceat(exact, np.searchsorted(lines, at[filled]), axis=0)
        out[1][filled] = np.add.reduceat(signs, np.searchsorted(starts, at[filled]), axis=0, dtype=np.int32)
    return np.hstack([out[0], out[1].view(np.uint64)])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of fingerprints: 1 for equal ones, else the estimated share in common, 0 to 1."""
    x, y = (np.ascontiguousarray(f[:, EXACT:]).view(np.int32).astype(float) for f in (a, b))
    norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.divide((x * y).sum(1), norm, out=np.zeros(len(x)), where=norm > 0)
    return np.where((a == b).all(1), 1.0, np.clip(cosine, 0.0, 1.0))


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in ranges, descending; the last row of a range is the first document of the next one."""
    held = None
    for whole in batches:
        for batch in text_slices(whole):
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            held = batch.slice(batch.num_rows - 1)
            same = batch.column("range").to_numpy()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = np.flatnonzero(same[1:] == same[:-1])
            rows = rows[~batch.column("borrowed").to_numpy(zero_copy_only=False)[rows]]
            thirds = [len(texts[k]) // 3 for k in rows]
            edited = [texts[k][: len(texts[k]) - n] + texts[k + 1][:n] for k, n in zip(rows, thirds)]
            prints, changed = fingerprints(batch.column("text")), fingerprints(pa.array(edited, pa.string()))
            as_text = [prints[rows], changed]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    pa.array([len(texts[k]) for k in rows], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    *(pa.array([row.tobytes().hex() for row in part], pa.string()) for part in as_text),
                    pa.array(likeness(prints[rows], changed)),
                    pa.array(likeness(prints[rows], prints[rows + 1])),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy of it whose end is replaced by the start of the next document.

    Documents are taken in descending ``doc_id``, the first following the last; a single one follows itself. The last
    third of the code points is replaced by as many of the next document, or all it has. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (hexadecimal), ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document). A null text counts as empty; a null
    ``doc_id`` comes last. Of rows with the same ``doc_id``, the one with the greater text comes first.

    Documents are dealt out in ranges of ids, whose bounds and largest ids come to the driver.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    docs = docs.select("doc_id", place.alias("place"), F.col("text").cast("string").alias("text"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = letters // RANGE_BYTES + 1
    bounds = sorted(set(docs.approxQuantile("place", [k / count for k in range(1, count)], 0.1 / count))) if count > 1 else []

    @F.pandas_udf("int")
    def range_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(np.array(bounds), ids.to_numpy(), "right"), dtype="int32")

    largest = {r.range: r.place for r in docs.groupBy(range_of("place").alias("range")).agg(F.max("place").alias("place")).collect()}
    ranges = sorted(largest)
    # The largest id of each range follows the smallest of the range above it.
    also = docs.sparkSession.createDataFrame(
        [(largest[r], ranges[(k + 1) % len(ranges)]) for k, r in enumerate(ranges)], "place long, to_range int"
    )
    visits = docs.join(F.broadcast(also), "place", "left").withColumn("own", range_of("place"))
    visits = visits.select(
        "doc_id", "place", "text",
        F.explode(
            F.when(F.col("to_range").isNull(), F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("borrowed"))))
            .otherwise(F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("borrowed")), F.struct(F.col("to_range").alias("range"), F.lit(True).alias("borrowed"))))
        ).alias("visit"),
    )
    return (
        visits.select("visit.range", "visit.borrowed", "doc_id", "place", "text")
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("range", "borrowed", F.desc("place"), F.desc("text"))
        .mapInArrow(
            _compare_with_next,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return compare_edits(read_documents(spark, root))
