"""From raw documents to packed training sequences, in stages that are each written before the next one reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratelake.llm.curriculum import in_training_order
from ratelake.llm.language_id import in_known_language
from ratelake.llm.ngram_join import one_of_each_group
from ratelake.llm.packing import pack_documents
from ratelake.llm.personal_data import without_personal_data
from ratelake.llm.storage import Scratch, read_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no language."""
    return in_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in the texts."""
    return without_personal_data(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to reach each source's target, in training order."""
    return in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_copies", drop_near_copies),
    ("mask_personal_data", mask_personal_data),
    ("mix_by_curriculum", mix_by_curriculum),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result is that of the last one."""
    scratch = Scratch(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name)
    return docs
