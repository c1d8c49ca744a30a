"""Mine phrases: words that occur together more often than apart.

Every place in the texts where a phrase can start is a suffix, of which the first ``LONGEST`` words count. Suffixes are
dealt out to tasks by their first two words, so those with a common beginning meet. Each task sorts pointers to its
suffixes by multikey three-way quicksort: word by word, into smaller, equal and greater ones. The pointers that are equal
in their first words are the occurrences of these words as a phrase, so the size of an equal part is a count. A part too
small for a phrase is not sorted any further.

Equal suffixes are counted where they are read. A pair of words so common that its suffixes would burden one task is dealt
out by three words, and its own count is summed afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import find_words, mix, text_bytes, text_slices

#: Words of the longest phrases, occurrences of the rarest ones, and phrases returned of each language.
LONGEST = 4
LEAST_COUNT = 30
BEST = 2_000
#: A phrase is dropped if a longer one around it has this share, in percent, of its occurrences.
ABSORBED = 80
#: A score is this many times the occurrences of a phrase, over those of its parts.
SCALE = 2_000_000
#: Words of text whose suffixes are sorted in one task, text bytes read at once, and phrase bytes held before they are sent.
PART_WORDS = 1_500_000
SLICE_BYTES = 4_000_000
HELD_BYTES = 16_000_000
#: Pairs of words with at least this share of all words can be common, so there are at most 100,000.
COMMON = 1e-5
UNKNOWN_LANGUAGE = "und"
#: Bytes that end a piece of text, across which no phrase goes, and bytes of words.
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Suffixes:
    """The words of a slice of texts, each of which starts a suffix that ends with its piece of text."""

    def __init__(self, texts: pa.Array, langs: list[str] | None = None):
        at, _ = text_bytes(texts)
        self.words = find_words(texts, _IN_WORD)
        doc = np.repeat(np.arange(len(texts)), self.words.counts)
        ended = np.append(0, np.cumsum(_ENDS_PIECE[self.words.data[at[0] : at[-1]]]))[self.words.start - at[0]]
        new = np.flatnonzero((np.diff(doc, prepend=-1) > 0) | (np.diff(ended, prepend=-1) > 0))
        #: The windows of words that are hashed below end with the piece.
        self.words.first = np.append(new, len(doc))
        self.left = np.repeat(self.words.first[1:], self.words.counts) - np.arange(len(doc))
        self.hashes = self.words.hashes(lower=True)
        self.names = sorted(set(langs or [""]))
        self.lang = np.searchsorted(self.names, langs)[doc] if langs else np.zeros(len(doc), int)

    def beginning(self, width: int) -> np.ndarray:
        """A hash of the first ``width`` words of each suffix."""
        return self.words.windows(self.hashes, width)

    def distinct(self, hashes: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the suffixes at ``where``, one of each language and hash, and how many there are."""
        own = hashes[where] + mix(self.lang[where].astype(np.uint64))
        _, first, count = np.unique(own, return_index=True, return_counts=True)
        return where[first], count

    def texts(self, where: np.ndarray, width: int, apart: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """First ``width`` words of the suffixes at ``where``, in lower case: their bytes, each with ``apart`` line breaks, and offsets."""
        start = self.words.start[where]
        length = self.words.end[where + np.minimum(self.left[where], width) - 1] - start
        at = np.append(0, np.cumsum(length + apart))
        body = np.full(at[-1], 10, np.uint8)
        # In small parts, whose indices stay in the processor's cache.
        for k in range(0, len(where), 8_192):
            size = length[k : k + 8_192]
            first = np.append(0, np.cumsum(size))
            step = np.arange(first[-1])
            letters = _LOWER[self.words.data[step + np.repeat(start[k : k + 8_192] - first[:-1], size)]]
            body[step + np.repeat(at[k : k + len(size)] - first[:-1], size)] = letters
        return body, at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice the count of all words (0), of each word (1), and of common pairs (2), whose hash is given."""
    for whole in batches:
        for batch in text_slices(whole, limit=SLICE_BYTES):
            found = Suffixes(batch.column("text"), batch.column("lang").to_pylist())
            where, count = found.distinct(found.hashes, np.arange(len(found.left)))
            body, at = found.texts(where, 1, apart=0)
            words = pa.Array.from_buffers(pa.binary(), len(where), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(body)])
            pairs, often = np.unique(found.beginning(2)[found.left > 1], return_counts=True)
            common = often >= max(10, COMMON / 2 * len(found.left))
            per_lang = np.bincount(found.lang, minlength=len(found.names))
            langs = found.names + [found.names[k] for k in found.lang[where]] + [""] * int(common.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(langs, pa.string()),
                    pa.array(np.repeat([0, 1, 2], [len(found.names), len(words), common.sum()]), pa.int32()),
                    pa.concat_arrays([pa.array([b""] * len(found.names), pa.binary()), words, pa.array([b""] * int(common.sum()), pa.binary())]),
                    pa.array(np.concatenate([np.zeros(len(langs) - common.sum(), np.int64), pairs[common].view(np.int64)])),
                    pa.array(np.concatenate([per_lang, count, often[common]]), pa.int64()),
                ],
                ["lang", "size", "phrase", "pair", "n"],
            )


def _deal_suffixes(parts: int, common):
    """Distinct suffixes of two words or more, with their counts, together for each part, and apart for common pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: ([], [])), 0

        def send() -> pa.RecordBatch:
            rows = [(part, apart, lang, b"".join(texts), b"".join(counts)) for (part, apart, lang), (texts, counts) in held.items()]
            types = (pa.int32(), pa.bool_(), pa.string(), pa.binary(), pa.binary())
            columns = zip(*rows) if rows else ((),) * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "apart", "lang", "phrases", "counts"])

        for whole in batches:
            for batch in text_slices(whole, limit=SLICE_BYTES):
                found = Suffixes(batch.column("text"), batch.column("lang").to_pylist())
                where, count = found.distinct(found.beginning(LONGEST), np.flatnonzero(found.left > 1))
                pair = found.beginning(2)[where]
                apart = np.isin(pair, common.value)
                part = (np.where(apart, found.beginning(3)[where], pair) % np.uint64(parts)).astype(np.int64)
                group = (part * 2 + apart) * len(found.names) + found.lang[where]
                # Suffixes with the same first words stand together, which compresses well.
                order = np.lexsort((pair, group))
                where, count, group = where[order], count[order].astype("<i4"), group[order]
                body, at = found.texts(where, LONGEST)
                cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group)).tolist()
                for a, b in zip(cuts[:-1], cuts[1:]):
                    rest, lang = divmod(int(group[a]), len(found.names))
                    texts, counts = held[rest // 2, bool(rest % 2), found.names[lang]]
                    texts.append(body[at[a] : at[b]].tobytes())
                    counts.append(count[a:b].tobytes())
                size += len(body)
                if size > HELD_BYTES:
                    yield send()
                    held.clear()
                    size = 0
        yield send()

    return run


def equal_parts(keys: np.ndarray, weights: np.ndarray, least: int, complete_from: int = 0) -> Iterator[tuple[int, int, int]]:
    """Sort pointers to rows of ``keys`` by multikey quicksort; yields depth, a pointer and weight of equal parts of 2 columns or more.

    Parts that weigh less than ``least`` are abandoned, but those equal in fewer than ``complete_from`` columns are not. A key of 0 ends
    a row.
    """
    columns = [np.ascontiguousarray(column) for column in keys.T]
    stack = [(np.arange(len(keys)), 0)]
    while stack:
        rows, depth = stack.pop()
        needed = least if depth >= complete_from else 1
        # Each pointer weighs 1 or more.
        if not len(rows) or (len(rows) < needed and weights[rows].sum() < needed):
            continue
        key = columns[depth][rows]
        pivot = key[len(key) // 2]
        stack += [(rows[key < pivot], depth), (rows[key > pivot], depth)]
        equal = rows[key == pivot]
        weight = int(weights[equal].sum())
        if pivot and weight >= (least if depth + 1 > complete_from else 1):
            if depth:
                yield depth + 1, int(equal[0]), weight
            if depth + 1 < len(columns):
                stack.append((equal, depth + 1))


def _columns(phrases: bytes) -> np.ndarray:
    """Hashes of the words of each phrase, a phrase to a line, and 0 where it has fewer than ``LONGEST``."""
    found = Suffixes(pa.array([phrases], pa.binary()))
    first = found.words.first[:-1]
    columns = np.zeros((len(first), LONGEST), np.uint64)
    for k in range(LONGEST):
        long = found.left[first] > k
        columns[long, k] = found.hashes[first[long] + k]
    return columns


def _sort_suffixes(least: int):
    """Phrases and their counts in each part. Those of two words that are dealt out apart are counted in full, however rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: ([], []))
        for batch in batches:
            for part, apart, lang, texts, counts in zip(*(c.to_pylist() for c in batch.columns)):
                held[part, apart, lang][0].append(texts)
                held[part, apart, lang][1].append(counts)
        for key in list(held):
            texts, counts = held.pop(key)
            columns = np.concatenate([_columns(text) for text in texts])
            rows = list(equal_parts(columns, np.frombuffer(b"".join(counts), "<i4").astype(np.int64), least, 2 if key[1] else 0))
            del columns
            body = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.append(-1, np.flatnonzero(body == 10))
            phrases = [b" ".join(body[ends[row] + 1 : ends[row + 1]].tobytes().split()[:depth]) for depth, row, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([key[2]] * len(rows), pa.string()),
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array(phrases, pa.binary()),
                    pa.array([r[2] for r in rows], pa.int64()),
                ],
                ["lang", "size", "phrase", "f"],
            )

    return run


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, scratch: Scratch | None = None, part_words: int = PART_WORDS) -> tuple[DataFrame, DataFrame]:
    """All words and phrases that occur ``least`` times or more in their language, and the words of each language.

    The first table has ``lang``, ``size`` (words), ``phrase`` (joined by spaces) and ``f``, the second ``lang`` and ``n``. Hashes of common pairs
    of words, at most 100,000, come to the driver.
    """
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text)
    words = (
        docs.mapInArrow(_count_words, "lang string, size int, phrase binary, pair long, n long")
        .groupBy("lang", "size", "phrase", "pair").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))
    )
    words = scratch.write(words, "words")
    totals = words.where("size = 0 AND n > 0").select("lang", "n")
    total = totals.agg(F.sum("n")).first()[0] or 0
    parts = total // part_words + 1
    share = max(COMMON, 0.25 / parts)
    pairs = np.array([r.pair for r in words.where((F.col("size") == 2) & (F.col("n") >= share * total)).select("pair").collect()], np.int64)
    found = (
        docs.mapInArrow(_deal_suffixes(parts, spark.sparkContext.broadcast(pairs.view(np.uint64))), "part int, apart boolean, lang string, phrases binary, counts binary")
        .repartitionById(parts, "part")
        .mapInArrow(_sort_suffixes(least), "lang string, size int, phrase binary, f long")
        .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    )
    found = found.union(words.where("size = 1").select("lang", "size", "phrase", F.col("n").alias("f")))
    return scratch.write(found.withColumn("phrase", F.col("phrase").cast("string")), "phrases"), totals


def score_phrases(counted: DataFrame, absorbed: int = ABSORBED) -> DataFrame:
    """Score the phrases of a table as ``count_phrases`` returns it, and drop those that are parts of longer ones.

    A phrase that occurs ``a`` times is cut in two where the score ``SCALE * a / (l + r)``, rounded down, is lowest, first of equals; ``l`` and
    ``r`` are the occurrences of the parts. It is dropped if its words stand in a longer phrase with ``absorbed`` percent of its occurrences.
    """
    phrases = counted.where("size > 1")
    words = F.split("phrase", " ")

    def part(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")),
    )
    exact = F.col("a").cast("decimal(38,0)")
    parts = counted.select("lang", F.col("phrase").alias("part"), "f")
    scored = (
        phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(cuts).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
        .join(parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * CAST(%d AS DECIMAL(10,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)" % SCALE))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: part(first, size)),
        )
    )
    around = counted.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = F.coalesce(100 * F.col("around").cast("decimal(38,0)") < absorbed * exact, F.lit(True))
    return scored.join(around, ["lang", "phrase"], "left").where(kept).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, scratch: Scratch | None = None, part_words: int = PART_WORDS) -> DataFrame:
    """The ``best`` phrases of 2 to ``LONGEST`` words in each ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are lower-cased (A-Z) and separated by spaces and tabs; no phrase crosses a line break or one of ``.,;:!?``. Higher scores come
    first, then more occurrences, then the phrase in byte order. ``n`` counts the words of the language. A null ``lang`` counts as
    ``UNKNOWN_LANGUAGE``, a null text as empty. Repeated rows count each.
    """
    counted, totals = count_phrases(docs, least, scratch, part_words)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share of the phrases come first, so that no task ranks all phrases of a language.
    scored = score_phrases(counted).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_mined(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return best_phrases(read_documents(spark, root))
