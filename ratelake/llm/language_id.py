"""Tell a document's language: first its family, then the language among its relatives.

Both steps use linear support vector machines on the shares of letter trigrams. The family is the one whose machine
gives the largest margin. Within a family there is a machine for each pair of languages, and the language
that wins most pairs is predicted. Related languages are told apart by what differs between just them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratelake.llm.storage import read_documents
from ratelake.llm.words import text_bytes, text_slices

#: Language families; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af".split(),
    "romance": "fr es it pt ro ca gl".split(),
    "slavic": "ru uk pl cs sk bg sr hr sl".split(),
}
#: Documents of a language learned from, about.
LEARNED_FROM = 1_000
UNDETERMINED = "und"
FEATURES = 2_048
#: Texts whose features are made at once, so that short ones take no more memory than long ones.
ROWS = 1_000
#: Letters without regard to the case of A-Z, bytes of other letters as they are, everything else alike.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed letter trigrams, one row for each text, and a last column of ones."""
    at, data = text_bytes(texts)
    body = _FOLDED[data[at[0] : at[-1]]]
    out = np.zeros((len(texts), FEATURES + 1), np.float32)
    out[:, -1] = 1
    if len(body) < 3:
        return out
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    code = (body[:-2] * 65_536 + body[1:-1] * 256 + body[2:]) * np.uint32(2_654_435_761) >> np.uint32(21)
    whole = (doc[:-2] == doc[2:]) & ((body[:-2] != 32) | (body[1:-1] != 32))
    counts = np.bincount(doc[:-2][whole] * FEATURES + code[whole], minlength=len(out) * FEATURES).reshape(len(out), FEATURES)
    out[:, :-1] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return out


def fit_svm(x: np.ndarray, side: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights that minimise the squared hinge loss; ``side`` is 1 or -1, weighed evenly, or 0 for rows that don't count.

    ``x`` has 32-bit numbers, as the weights do, so that no step copies it.
    """
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)) * (side != 0)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - side * (x @ ahead))
        step = ahead + np.float32(0.25) * (2 * ((share * side * slack).astype(np.float32) @ x) - np.float32(ridge) * ahead)
        weights, ahead = step, step + np.float32(k / (k + 3)) * (step - weights)
    return weights


class LanguageModel:
    """Machines for the families, and for each pair of languages within one."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        """Learn from the features of texts and their languages."""
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        own = np.array([family_of.get(lang, lang) for lang in langs])
        self.families = sorted(set(own))
        self.members = {f: sorted(set(langs[own == f])) for f in self.families}
        self.by_family = np.array([fit_svm(x, np.where(own == f, 1, -1)) for f in self.families]).T
        self.by_pair = {
            pair: fit_svm(x, np.select([langs == pair[0], langs == pair[1]], [1, -1]))
            for members in self.members.values()
            for pair in combinations(members, 2)
        }

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language of each row, and a confidence from 0 to 1 that falls with the closest decision."""
        margins = x @ self.by_family
        best = margins.argmax(1)
        sure = margins.max(1)
        langs = np.empty(len(x), object)
        for k, family in enumerate(self.families):
            rows, members = np.flatnonzero(best == k), self.members[family]
            won = np.zeros((len(rows), len(members)))
            for (a, b), weights in self.by_pair.items():
                if a in members:
                    margin = x[rows] @ weights
                    # Margins break ties between languages that win as many pairs.
                    won[:, members.index(a)] += (margin > 0) + 1e-3 * np.tanh(margin)
                    won[:, members.index(b)] += (margin <= 0) - 1e-3 * np.tanh(margin)
                    sure[rows] = np.minimum(sure[rows], np.abs(margin))
            langs[rows] = np.array(members, object)[won.argmax(1)] if len(rows) else []
        return langs, 1 / (1 + np.exp(-4 * np.clip(sure, -10, 10)))


def learn_languages(labelled: DataFrame, learned_from: int = LEARNED_FROM) -> LanguageModel | None:
    """Learn from about ``learned_from`` texts of each ``lang``, chosen by a hash of ``doc_id``; None if there are none.

    The documents counted by language and the features of the chosen ones, 8 KB each, come to the driver.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", F.xxhash64("doc_id").alias("place"), "text")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in sorted(counts.items()):
        share = F.when(F.col("lang") == lang, min(1.0, learned_from / count)).otherwise(share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, rows=ROWS):
                rows = pa.array([r.tobytes() for r in trigram_shares(batch.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), rows], ["lang", "place", "x"])

    if not counts:
        return None
    chosen = known.where(F.pmod("place", F.lit(1_000_000)) / 1_000_000 < share).mapInArrow(features, "lang string, place long, x binary").toArrow()
    order = np.lexsort((chosen.column("place").to_numpy(), np.array(chosen.column("lang").to_pylist(), object).astype(str)))
    x = np.empty((len(order), FEATURES + 1), np.float32)
    row_of, row = np.argsort(order), 0
    for chunk in chosen.column("x").chunks:
        for features_of in chunk:
            x[row_of[row]] = np.frombuffer(features_of.as_buffer(), np.float32)
            row += 1
    langs = np.array(chosen.column("lang").to_pylist())[order]
    del chosen
    return LanguageModel(x, langs) if len(langs) else None


def _predict(model: LanguageModel | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each text has a letter, its language, and the confidence."""
    written = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
    langs, scores = np.full(len(written), UNDETERMINED, object), np.zeros(len(written))
    if model:
        found, sure = model.predict(trigram_shares(texts))
        langs[written], scores[written] = found[written], sure[written]
    return written, langs, scores


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None, learned_from: int = LEARNED_FROM) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (confidence, 0 to 1) of each row of ``docs``.

    Learns from ``labelled`` (by default ``docs``) as ``learn_languages`` does, those with ``crc32(doc_id) % 3 = 1`` held out. Only the text
    counts for a prediction. A text that is null or has no letter is ``UNDETERMINED`` with score 0, and so is every text if there is
    nothing to learn from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_languages((labelled or docs).where(~held_out), learned_from)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, rows=ROWS):
                _, langs, scores = _predict(model, batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return (
        docs.select("doc_id", "text")
        .mapInArrow(predict, "doc_id long, lang_pred string, score double")
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
    )


def languages_identified(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_documents(spark, root))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter; where ``lang`` is null, the predicted one is filled in.

    If there are no labels to learn from, nothing is predicted and ``lang`` stays null. Each row is judged where it is read.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    at = docs.columns.index("lang")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, rows=ROWS):
                written, langs, _ = _predict(model, batch.column("text"))
                given = batch.column("lang").to_pylist()
                langs = [lang if lang is not None else (None if new == UNDETERMINED else new) for lang, new in zip(given, langs)]
                filled = batch.set_column(at, batch.schema.field(at), pa.array(langs, batch.column("lang").type))
                yield filled.filter(pa.array(written))

    return docs.mapInArrow(fill, StructType([StructField(f.name, f.dataType) for f in docs.schema]))
