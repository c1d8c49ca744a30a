"""Score documents for quality by a ranking learned from preference pairs.

Each pair of a good and a bad document says that the first is preferred. In the Bradley-Terry model the odds of that
are ``exp(score difference)``, so with scores linear in a document's features, the logistic loss on feature differences
gives the weights. A quantile of the scores, at the share of bad documents, then separates the two.

All labelled documents count, each in its pairs with all documents of the other kind. The loss of a pair depends only on the
two scores, so documents of one kind with nearly the same score are summed where they are stored, and only sums are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import find_words, mix, text_bytes, text_slices

#: Labelled documents whose scores differ by less are paired together.
SCORE_STEP = 0.1
#: A document with at least this score is good.
ACCEPTED = 0.3

_CLASSES = np.zeros((8, 256), np.float32)
for _row, _members in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\n\r\v\f", b"#*$%&|<>", b"!?", b".,;:'\"()-", b"\n")):
    _CLASSES[_row, list(_members)] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, word lengths and repetition; one row for each text, zeros for an empty one."""
    at, data = text_bytes(texts)
    words = find_words(texts)
    out = np.zeros((len(texts), 14))
    filled = np.flatnonzero(words.counts)
    if not len(filled):
        return out
    chars, count = np.diff(at)[filled], words.counts[filled]
    begin = words.first[:-1][filled]
    body = data[at[0] : at[-1]]
    for k, members in enumerate(_CLASSES):
        # Offsets of empty texts add nothing: only starts of texts with words are summed, each up to its own end.
        total = np.concatenate([[0], np.cumsum(members[body], dtype=np.float64)])
        out[filled, k] = (total[at[1:][filled] - at[0]] - total[at[:-1][filled] - at[0]]) / chars
    hashes, length = words.hashes(lower=True), words.end - words.start
    doc = np.repeat(np.arange(len(texts)), words.counts)
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    _, once = np.unique(mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    windows = mix(words.windows(hashes, 4) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, distinct = np.unique(windows, return_index=True)
    out[filled, 8] = np.add.reduceat(same, begin) / count
    out[filled, 9] = np.bincount(doc[once], minlength=len(texts))[filled] / np.sqrt(count)
    out[filled, 10] = np.bincount(doc[distinct], minlength=len(texts))[filled] / count
    out[filled, 11] = np.log1p(np.add.reduceat(length, begin) / count)
    out[filled, 12] = np.add.reduceat((length == 1).astype(float), begin) / count
    out[filled, 13] = np.log1p(count)
    return out


@dataclass
class Ranking:
    """Weights of standardised features, and the score that separates good from bad."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -5, 5)
        return np.hstack([z, np.abs(z)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, ``ACCEPTED`` at the threshold."""
        raw = self.features(x) @ self.weights - self.threshold + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(labelled: DataFrame, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the good and over the bad documents of each step of scores.

    Each is a matrix: the products of the document's features, with a 1 before them, so it also has their number and plain sums.
    """
    size = 1 + len(model.weights)
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            z = model.features(_matrix(batch.column("x")))
            place = 2 * np.rint(z @ model.weights / SCORE_STEP).astype(int) + batch.column("good").to_numpy(zero_copy_only=False)
            rows = np.hstack([np.ones((len(z), 1)), z])
            for key in np.unique(place).tolist():
                part = rows[place == key]
                sums[key] = sums.get(key, 0) + (part.T @ part)[upper]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["place", "sums"])

    parts = labelled.mapInArrow(add, "place long, sums array<double>").select("place", F.posexplode("sums").alias("at", "part"))
    total = parts.groupBy("place", "at").agg(F.sum("part").alias("total")).toArrow().to_pandas().pivot(index="place", columns="at", values="total")
    full = np.zeros((len(total), size, size))
    full[:, upper[0], upper[1]] = full[:, upper[1], upper[0]] = total.to_numpy()
    good = total.index.to_numpy() % 2 == 1
    return full[good], full[~good]


def _quantile(frame: DataFrame, column: str, share: float) -> float:
    """The exact quantile: rows are counted in narrow steps, then only those of the step that holds it are put in order."""
    step = F.floor(F.col(column) * 100)
    counts = np.array(sorted(tuple(r) for r in frame.groupBy(step).count().collect()))
    end = counts[:, 1].cumsum()
    place = share * (end[-1] - 1)
    first, last = np.searchsorted(end, [np.floor(place), np.ceil(place)], side="right")
    before = end[first] - counts[first, 1]
    within = (place - before) / max(end[last] - before - 1, 1)
    near = frame.where(step.between(int(counts[first, 0]), int(counts[last, 0])))
    return near.select(F.percentile(column, F.lit(float(within)))).first()[0]


def learn_ranking(labelled: DataFrame, ridge: float = 1e-3) -> Ranking:
    """Fit the ranking to all pairs of a good and a bad row of ``labelled``: ``good`` boolean, features ``x``.

    Without rows of both kinds every document scores ``ACCEPTED``. Weights are rounded, so that it doesn't matter in which order rows
    are summed.
    """
    values = labelled.select("good", F.posexplode("x").alias("at", "value"))
    spread = F.stddev_pop("value").alias("spread")
    about = values.groupBy("at").agg(F.avg("value").alias("mean"), spread, F.count("*").alias("n"), F.count_if("good").alias("good")).orderBy("at").toPandas()
    size = text_features(pa.array([""])).shape[1]
    if not len(about) or about.good[0] in (0, about.n[0]):
        return Ranking(np.zeros(size), np.ones(size), np.zeros(2 * size), 0.0)
    model = Ranking(about["mean"].to_numpy().round(9), about["spread"].to_numpy().round(9) + 1e-6, np.zeros(2 * size), 0.0)
    for _ in range(25):
        good, bad = _summed(labelled, model)
        n_good, n_bad, sum_good, sum_bad = good[:, 0, 0], bad[:, 0, 0], good[:, 0, 1:], bad[:, 0, 1:]
        ahead = (sum_good @ model.weights / n_good)[:, None] - sum_bad @ model.weights / n_bad
        lost = 1 / (1 + np.exp(np.clip(ahead, -50, 50)))
        unsure = lost * (1 - lost)
        pairs = n_good.sum() * n_bad.sum()
        gradient = ((lost @ n_bad) @ sum_good - (n_good @ lost) @ sum_bad) / pairs - ridge * model.weights
        crossed = sum_good.T @ unsure @ sum_bad
        own = np.tensordot(unsure @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ unsure, bad[:, 1:, 1:], 1)
        change = np.linalg.solve((own - crossed - crossed.T) / pairs + ridge * np.eye(2 * size), gradient)
        model.weights = model.weights + change
        if np.abs(change).max() < 2e-3:
            break
    model.weights = model.weights.round(6)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.features(_matrix(batch.column("x"))) @ model.weights)], ["score"])

    model.threshold = _quantile(labelled.select("x").mapInArrow(score, "score double"), "score", 1 - about.good[0] / about.n[0])
    return model


def rank_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1: good) of each row of ``docs``.

    Learns from all rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) whose ``crc32(doc_id)`` isn't a multiple of 5; the rest is
    held out. Only the text counts for a score. A null text counts as empty; null labels are ignored.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                x = text_features(batch.column("text"))
                rows = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "x"])

    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    described = scratch.write(texts.mapInArrow(features, "doc_id long, x array<double>"), "features")
    known = labels.where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    model = learn_ranking(scratch.write(described.join(known, "doc_id").select("good", "x"), "labelled"))
    scratch.drop("labelled")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return described.mapInArrow(score, "doc_id long, score double, predicted int").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"
    )


def documents_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return rank_documents(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
