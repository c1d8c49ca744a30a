"""Group spelling variants: words that differ by one letter, found by walking all words through a trie at once.

The trie is a table of edges. A state is a word, a position in it, a node, and the edits used so far. In each step all
states are joined with the edges of their nodes and follow every edge whose letters fit the word with at most one
edit. States that end with one edit where a word ends are neighbours.

Two things keep the table of states small. Chains without branches are one edge, so steps grow with the branches on
a path, not with the letters of a word. And an edit lies in one half of a word. So each word starts in the middle, at the
node of its unchanged first half, and again in a trie of reversed words at that of its second half. No states start at the root,
where all words would meet.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import text_slices

#: Letters and occurrences from which on a run of letters counts as a word.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
FORM_RATIO = 5
#: One in so many runs of letters loses a letter, so that the corpus has misspellings whose origin is known.
DAMAGED = 199
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def count_runs(least_letters: int, damaged: int | None):
    """Runs of letters with A-Z lowered, counted for each slice of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                found: Counter[str] = Counter()
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    for word, n in Counter(_RUN.findall((text.as_py() or b"").translate(_LOWER).decode())).items():
                        if damaged and (h := zlib.crc32(f"{doc}:{word}".encode())) % damaged == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1 :]
                        if len(word) >= least_letters:
                            found[word] += n
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return run


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, damaged: int | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences in the texts of ``docs``, of all words frequent and long enough.

    With ``damaged``, one in so many words of a document, chosen by a hash, loses a letter everywhere in it.
    """
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return (
        docs.mapInArrow(count_runs(least_letters, damaged), "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    )


def _beginnings(root: int):
    """Every beginning of a word, and of its reverse, from ``root`` letters on: its hash as a node, and the letter after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "backward", "depth", "node", "letter"]
        types = [pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.int32()]

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for word_id, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
                for backward in (False, True):
                    letters = word[::-1] if backward else word
                    state = blake2b(letters[:root].encode(), digest_size=8, person=b"back" if backward else b"")
                    for depth in range(root, len(letters) + 1):
                        letter = letters[depth : depth + 1]
                        yield word_id, backward, depth, int.from_bytes(state.digest(), "little", signed=True), ord(letter) if letter else None
                        state.update(letter.encode())

        for batch in batches:
            found = rows(batch)
            while chunk := list(islice(found, 100_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], names)

    return run


def _letter_bit(code: Column) -> Column:
    """One of 64 bits for a letter's code point."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), code % 64)


def _trie(words: DataFrame, root: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Start states and edges of the tries of ``words`` (``id``, ``word``) and of their reverses.

    An edge leads from ``node`` to ``child`` by the letters of ``label``; ``ends`` is the id of the word that ends there, and
    ``onward`` has a bit for each letter that goes on from there.
    """
    begun = words.select("id", "word").mapInArrow(_beginnings(root), "id long, backward boolean, depth int, node long, letter int")
    begun = scratch.write(begun, "beginnings")
    # Nodes are the roots, branches and ends of words. One word of each node makes the edge that leads there.
    nodes = begun.where(F.col("depth") > root).groupBy("node").agg(
        F.min("letter").alias("least"), F.max("letter").alias("most"), F.max(F.when(F.col("letter").isNull(), F.col("id"))).alias("ends"), F.min("id").alias("by"),
        F.bit_or(_letter_bit(F.col("letter"))).alias("onward"),
    )
    nodes = nodes.where("least <> most OR ends IS NOT NULL").drop("least", "most")
    stop = F.struct("depth", "node", "ends", "by", "onward").alias("stop")
    none = F.lit(None).cast("long")
    stops = begun.where(F.col("depth") == root).withColumns({"ends": none, "by": none, "onward": none}).select("id", "backward", stop)
    stops = stops.union(begun.where(F.col("depth") > root).join(nodes, "node").select("id", "backward", stop))
    walks = stops.groupBy("id", "backward").agg(F.array_sort(F.collect_list("stop")).alias("stops")).join(words.select("id", "word"), "id")
    walks = scratch.write(walks.withColumn("letters", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))).drop("word"), "walks")
    steps = F.zip_with(F.slice("stops", F.lit(1), F.size("stops") - 1), F.slice("stops", F.lit(2), F.size("stops") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    edges = walks.select("id", "letters", F.explode(steps).alias("step")).where("step.b.by = id").select(
        F.col("step.a.node").alias("node"),
        F.col("step.b.node").alias("child"),
        "step.b.ends",
        F.coalesce("step.b.onward", F.lit(0).cast("long")).alias("onward"),
        F.substring("letters", F.col("step.a.depth") + 1, F.col("step.b.depth") - F.col("step.a.depth")).alias("label"),
    )
    kept = F.floor((F.length("letters") + F.col("backward").cast("int")) / 2)
    start = F.element_at(F.filter("stops", lambda s: s["depth"] <= kept), -1)
    states = walks.select("id", "letters", start["depth"].alias("position"), start["node"].alias("node"), F.lit(0).alias("edits"))
    return states, scratch.write(edges, "edges")


def _follow(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one edge further, for every edge whose label fits the word with at most one edit in all."""
    size = F.length("label")

    def fits(longer: int, edits: int) -> Column:
        """The state after as many letters as the label has and ``longer`` more, if they fit with ``edits`` new edits."""
        letters = F.substring("letters", F.col("position") + 1, size + longer)
        same = letters == F.col("label") if not edits else (F.col("edits") == 0) & (F.levenshtein(letters, F.col("label"), 1) == 1)
        after = F.col("position") + size + longer
        return F.when((after <= F.length("letters")) & same, F.struct(after.alias("position"), (F.col("edits") + edits).alias("edits")))

    ways = F.explode(F.array(fits(0, 0), fits(0, 1), fits(1, 1), fits(-1, 1))).alias("way")
    found = states.join(edges, "node").select("id", "letters", F.col("child").alias("node"), "ends", "onward", ways).where("way IS NOT NULL")
    found = found.select("id", "letters", "way.position", "node", "way.edits", "ends", "onward")
    # After an edit, the word must end here or go on with its next letter.
    rest = F.substring("letters", F.col("position") + 1, F.lit(1))
    goes_on = F.when(rest == "", F.col("ends").isNotNull()).otherwise(F.col("onward").bitwiseAND(_letter_bit(F.ascii(rest))) != 0)
    return found.where((F.col("edits") == 0) | goes_on).drop("onward")


def near_words(words: DataFrame, scratch: Scratch, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``id`` and ``near``, both ways, for all ids of ``words`` (``id``, ``word``) that one inserted, deleted or replaced letter parts.

    No word may have fewer than ``least_letters`` letters, 3 at least: a shorter one could end before the middle of another.
    """
    if least_letters < 3:
        raise ValueError("words need three letters or more")
    states, edges = _trie(words, least_letters // 2, scratch)
    pairs, level = None, 0
    while level == 0 or not states.isEmpty():
        states = scratch.write(_follow(states, edges), f"states-{level}")
        found = states.where((F.col("edits") == 1) & (F.col("position") == F.length("letters")) & F.col("ends").isNotNull())
        found = found.select("id", F.col("ends").alias("near"))
        pairs = found if pairs is None else pairs.union(found)
        states, level = states.drop("ends"), level + 1
    return pairs.distinct()


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, ratio: float = FORM_RATIO, scratch: Scratch | None = None) -> DataFrame:
    """The form and root of each of ``words`` (``word``, ``n``), of which it may be a misspelling.

    Near words differ by one inserted, deleted or replaced code point. A word's ``form`` is its most frequent near word, the first in
    code-point order of several, if that is ``ratio`` times as frequent or more, else null. ``root`` follows forms to the last one, the
    word itself if it has none. Also returns ``n``, ``n_near`` (near words) and ``form_n`` (occurrences of the form).
    Words are distinct, not null, and have ``least_letters`` or more.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    scratch = scratch or Scratch(words.sparkSession)
    words = scratch.write(words.select(F.xxhash64("word").alias("id"), "word", "n"), "words")
    best = F.min(F.struct(-F.col("n"), F.col("word"), F.col("near"))).alias("best")
    near = near_words(words, scratch, least_letters).join(words.select(F.col("id").alias("near"), "word", "n"), "near")
    near = near.groupBy("id").agg(F.count("*").alias("n_near"), best)
    near = near.select("id", "n_near", F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"), F.col("best.near").alias("form_id"))
    near = scratch.write(near.join(words, "id").withColumn("is_form", F.col("form_n") >= ratio * F.col("n")).drop("word", "n"), "near")
    # Each pass doubles the forms followed. Their frequency grows by the ratio each time, which bounds them.
    roots = scratch.write(near.where("is_form").select("id", F.col("form_id").alias("root_id"), F.col("form").alias("root")), "roots-0")
    longest = log(max(words.agg(F.max("n")).first()[0] or 1, 1), ratio) + 1
    for k in range(1, ceil(log2(longest)) + 1):
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("root").alias("next"))
        roots = roots.join(further, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id"), F.coalesce("next", "root").alias("root"))
        roots = scratch.write(roots, f"roots-{k}")
    return (
        words.join(near, "id", "left").join(roots.select("id", "root"), "id", "left")
        .select(
            "word",
            F.when(F.col("is_form"), F.col("form")).alias("form"),
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(F.col("is_form"), F.col("form_n")).alias("form_n"),
        )
    )


def variants_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of all words in the documents, some of which lose a letter so that there are misspellings to find."""
    return group_variants(count_words(read_documents(spark, root), damaged=DAMAGED))
