"""Count a tokenizer's tokens per document without tokenizing the documents.

A text is split into pre-tokens that the tokenizer would never join. Each distinct pre-token of the corpus is
tokenized once, for the number of its pieces only. A document's count is the sum over its pre-token frequencies, so
no ids are made for whole texts.

Frequent pre-tokens make up most of a text. The pieces of up to ``MOST_KNOWN`` of them are sent to all tasks, which sum
them where the text is read. Only the others are joined by a shuffle, where no key is frequent.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratelake.llm.storage import Scratch, read_documents
from ratelake.llm.words import text_slices

#: Tokens that fit into one training sequence.
TOKEN_LIMIT = 2048
#: Pre-tokens whose pieces are sent to all tasks, and the length in bytes up to which they are.
MOST_KNOWN = 200_000
KNOWN_BYTES = 64
_PUNCTUATION = b".,;:!?"
#: Text bytes whose pre-tokens are collected at once, and parts of texts whose pieces a Python worker remembers.
SLICE_BYTES = 8_000_000
REMEMBERED = 1_000_000


def pretokens(part: bytes) -> tuple[bytes, ...]:
    """The pre-tokens of a part of a UTF-8 text between white space: the punctuation that follows a word stands apart.

    It suits tokenizers that drop white space and end every token between an ASCII letter and punctuation after it.
    """
    word = part.rstrip(_PUNCTUATION)
    return (word, part[len(word) :]) if len(word) < len(part) and word[-1:].isalpha() else (part,)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, limit=SLICE_BYTES):
            found: Counter[bytes] = Counter()
            for part, n in Counter(b" ".join(batch.column("text").to_pylist()).split()).items():
                for pretoken in pretokens(part):
                    found[pretoken] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["pretoken", "n"])


def _count_pieces(model: str):
    """Pieces of each pre-token. ``model`` is the text of a tokenizer's JSON file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            parts = [part.decode() for part in batch.column("pretoken").to_pylist()]
            pieces = [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], ["pretoken", "n", "pieces"])

    return run


def _sum_known(known):
    """One row per document with the sum over known pre-tokens, and one for each other pre-token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = known.value
        # Pieces of the parts whose pre-tokens are all known.
        seen: dict[bytes, int] = {}

        for whole in batches:
            for batch in text_slices(whole):
                if len(seen) > REMEMBERED:
                    seen.clear()
                totals, of_row, others, counts = [], [], [], []
                for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                    total = 0
                    for part, n in Counter(text.as_py().split()).items():
                        pieces = seen.get(part)
                        if pieces is None:
                            pieces, before = 0, len(others)
                            for pretoken in pretokens(part):
                                if pretoken in pieces_of:
                                    pieces += pieces_of[pretoken]
                                else:
                                    of_row.append(row)
                                    others.append(pretoken)
                                    counts.append(n)
                            if len(others) == before:
                                seen[part] = pieces
                        total += n * pieces
                    totals.append(total)
                none = [pa.nulls(len(others), batch.column(name).type) for name in ("doc_id", "n_bytes")]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([batch.column("doc_id"), none[0]]),
                        pa.concat_arrays([batch.column("n_bytes"), none[1]]),
                        pa.concat_arrays([batch.column("row"), pa.array(of_row, pa.int64())]),
                        pa.array([None] * len(totals) + others, pa.binary()),
                        pa.array(totals + counts, pa.int64()),
                    ],
                    ["doc_id", "n_bytes", "row", "pretoken", "n"],
                )

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, most_known: int = MOST_KNOWN, scratch: Scratch | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of each row of ``docs``.

    ``tokenizer_file`` is a tokenizer in the JSON format of the tokenizers library, one that drops white space and
    splits words from punctuation. Special tokens count where a text spells them; none are added, and nothing is cut or
    padded. A null text counts as empty and has no tokens. Repeated rows are counted each.

    The frequent pre-tokens, at most ``most_known``, come to the driver and are sent to all tasks.
    """
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    own = [StructField(f.name, f.dataType) for f in docs.schema if f.name != "text"]
    pieces = scratch.write(
        docs.select("text").mapInArrow(_vocabulary, "pretoken binary, n long")
        .groupBy("pretoken").agg(F.sum("n").alias("n"))
        .mapInArrow(_count_pieces(model), "pretoken binary, n long, pieces long"),
        "pieces",
    )
    # Frequencies by powers of two tell from which one on the pre-tokens are few enough.
    short = F.length("pretoken") <= KNOWN_BYTES
    least, total = 64, 0
    for row in sorted(pieces.where(short).groupBy(F.floor(F.log2("n")).alias("power")).count().collect(), reverse=True):
        total += row["count"]
        if total > most_known:
            break
        least = row.power
    frequent = short & (F.col("n") >= F.lit(2.0) ** least)
    known = {bytes(r.pretoken): r.pieces for r in pieces.where(frequent).toLocalIterator()}
    parts = scratch.write(
        docs.mapInArrow(_sum_known(spark.sparkContext.broadcast(known)), StructType([*own, *pieces.schema[:2]])), "parts"
    )
    rest = (
        parts.where("pretoken IS NOT NULL").join(pieces.where(~frequent).select("pretoken", "pieces"), "pretoken")
        .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("rest"))
    )
    return parts.where("pretoken IS NULL").join(rest, "row", "left").select("doc_id", "n_bytes", (F.col("n") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))


def tokens_counted(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document by the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    counted = count_tokens(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
