"""Pack tokenized documents into fixed-length training sequences by their length histogram.

Documents longer than a sequence are cut into full pieces and a rest. A packing plan is made from the histogram of
the rests alone: lengths are placed longest first, each into the packs filled least so far, and equal packs are
counted as one pattern. Pieces then find their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelake.llm.ranking import total_before
from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import text_slices

SEQUENCE = 2048
END_ID = 1
#: Packs opened from the start, as shares above the least possible number.
SPARE = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05)
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 400_000
#: How the byte-level vocabulary's tokenizer splits a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters of white space in a row from which on the tokenizer's own library is used, which is slower but takes any number.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
_TWO_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def cut_at_spaces(text: str) -> list[str]:
    """Parts of ``text`` that are tokenized on their own: it is cut before each single space between visible characters."""
    if _TWO_SPACES.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + part for part in rest)]


def packing_plan(histogram: dict[int, int], room: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces: ``(length, first rank, end rank, first sequence, offset)``.

    Pieces of ``length`` with ranks from ``first rank`` on go to consecutive sequences, each at ``offset``. As the
    fill evens out over the packs that are open from the start, their number decides how full they get; of the
    numbers in ``SPARE`` the one that needs the fewest sequences is taken.
    """
    full = sum(length * n for length, n in histogram.items()) / room
    packed = min((_shortest_first(histogram, math.ceil(full * (1 + s)), room) for s in SPARE), key=lambda p: sum(n for n, _ in p))
    places, rank, sequence = [], Counter(), 0
    for count, pattern in packed:
        offset = 0
        for length in pattern:
            places.append((length, rank[length], rank[length] + count, sequence, offset))
            rank[length] += count
            offset += length
        sequence += count
    return places


def _shortest_first(histogram: dict[int, int], opened: int, room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths and how many packs have each, with ``opened`` packs from the start."""
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list, {0: [(opened, ())]})
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fill = min((f for f, p in packs.items() if p), default=room)
            if fill + length > room:
                packs[length].append((left, (length,)))
                break
            count, pattern = packs[fill].pop()
            used = min(left, count)
            if count > used:
                packs[fill].append((count - used, pattern))
            packs[fill + length].append((used, (*pattern, length)))
            left -= used
    return [pack for fill in sorted(packs) if fill for pack in packs[fill]]


def _pieces(tokenizer: str, ranks: bytes, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.split() for line in ranks.splitlines())
        encoder = tiktoken.Encoding(
            "byte-level", pat_str=WORD_PATTERN, mergeable_ranks={base64.b64decode(w): int(r) for w, r in lines}, special_tokens={}
        )
        special = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
        # The empty group keeps the pattern from matching anything if there are no special tokens.
        spelled = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})")
        known: dict[str, bytes] = {}
        end = END_ID.to_bytes(4, "little")

        def ids_of(text: str) -> bytes:
            if _LONG_SPACE.search(text):
                return array("I", Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids).tobytes()
            found = []
            for k, between in enumerate(spelled.split(text)):
                if k % 2:
                    found.append(special[between].to_bytes(4, "little"))
                    continue
                parts = cut_at_spaces(between)
                for part in set(parts).difference(known):
                    known[part] = array("I", encoder.encode_ordinary(part)).tobytes()
                found += map(known.__getitem__, parts)
            return b"".join(found)

        for whole in batches:
            for batch in text_slices(whole):
                if len(known) > REMEMBERED:
                    known.clear()
                rows = []
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = ids_of(text or "") + end
                    for at in range(0, len(ids), 4 * room):
                        piece = ids[at : at + 4 * room]
                        rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = SEQUENCE, scratch: Scratch | None = None) -> DataFrame:
    """Place the tokens of every row of ``docs`` (``doc_id``, ``text``) in sequences of at most ``room`` ids.

    ``tokenizer_file`` is a byte-level tokenizer in the JSON format of the tokenizers library. Beside it lies its vocabulary with the
    ending ``.tiktoken``, a token in base 64 and its id on each line. A document's ids are those of its text, in which special
    tokens count where they are spelled out, and one ``END_ID``; a null text counts as empty. Returns per piece
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, gapless from 0.
    Repeated rows are packed as documents of their own.

    The histogram, at most ``room`` rows, comes to the driver, and the plan made of it is broadcast.
    """
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(f"{os.path.splitext(tokenizer_file)[0]}.tiktoken", "rb") as file:
        ranks = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = scratch.write(
        docs.mapInArrow(_pieces(tokenizer, ranks, room), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"),
        "pieces",
    )
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        packing_plan(histogram, room), "of_length long, first long, end long, first_sequence long, offset long"
    )
    ranked = total_before(pieces, "length", F.lit(1), F.struct("doc_id", "start"), sum(histogram.values()))
    fits = (F.col("length") == F.col("of_length")) & (F.col("before") >= F.col("first")) & (F.col("before") < F.col("end"))
    return ranked.join(F.broadcast(plan), fits).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.col("before") - F.col("first")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in packed sequences, tokenized by the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
