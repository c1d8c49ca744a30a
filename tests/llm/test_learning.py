"""Mixing, packing, language and quality: exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, texts

from ratelake.llm.curriculum import curriculum_mix, in_training_order, mix_sources, source_targets
from ratelake.llm.language_id import identify_languages, in_known_language
from ratelake.llm.packing import cut_at_spaces, pack_documents, packing_plan
from ratelake.llm.personal_data import without_personal_data
from ratelake.llm.quality_ranking import learn_ranking, rank_documents


def test_targets_share_all_words_within_limits():
    target = source_targets({"a": 10, "b": 1000, None: 500, "c": 0})
    assert target["a"] == 30 and target["c"] == 0 and sum(target.values()) == pytest.approx(1510)
    assert source_targets({}) == {}


def test_mix_reaches_targets(spark):
    docs = documents(spark, texts())
    taken, target = defaultdict(int), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in mix_sources(docs).collect():
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert in_training_order(docs).columns == docs.columns
    assert mix_sources(documents(spark, [])).count() == 0


def test_mix_comes_in_training_order(spark, data_dir):
    rows = curriculum_mix(spark, f"{data_dir}/sf0.01").collect()
    places = [(r.positions[0] if r.positions else 1.0, r.doc_id) for r in rows]
    assert len(places) == 1000 and places == sorted(places)


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = texts() + [(500, " two  spaces \n and\tmore   "), (501, "it's 12 o'clock!? ")]
    rows += [(502, "hello <|endoftext|> world<|endoftext|>"), (503, "a" + " " * 2_000_000 + "b <|endoftext|>")]
    pieces = pack_documents(documents(spark, rows), os.path.join(folder, "byte_bpe_50k.json")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in rows:
        ids, at = [*encoder.encode(text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_plan_places_each_length_as_often_as_it_occurs():
    histogram = {2048: 3, 1500: 7, 600: 20, 90: 55, 1: 4}
    placed = defaultdict(int)
    for length, first, end, _, _ in packing_plan(histogram):
        assert placed[length] == first
        placed[length] = end
    assert placed == histogram and packing_plan({}) == []
    assert "".join(cut_at_spaces(" a b  c \n d ")) == " a b  c \n d "


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    odd = documents(spark, [(1, None), (2, "12 34 !? 5² ½"), *((k, f"plain words {k}") for k in range(3, 20))])
    assert {r.doc_id for r in identify_languages(odd).where("lang_pred = 'und'").collect()} == {1, 2}
    assert {r.doc_id for r in in_known_language(odd).collect()} == set(range(3, 20))
    assert identify_languages(documents(spark, [])).count() == 0


def test_columns_may_have_any_names(spark):
    # Document databases export an _id; it and the other columns stay as they are.
    docs = documents(spark, texts()[:12]).withColumnsRenamed({"id": "_id", "token": "_position", "part": "_terms"})
    for operator in (in_known_language, without_personal_data, in_training_order):
        assert operator(docs).select("_id", "_position", "_terms").distinct().collect() == [("x", "y", 1)]


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = documents(spark, [(1, None), (2, "12 34 !?"), *((k, f"plain words {k}") for k in range(3, 20))])
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.doc_id, r.lang) for r in in_known_language(docs).collect()} == {(k, None) for k in range(3, 20)}


def test_quality_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    found = rank_documents(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.quality == found.predicted).mean() > 0.97
    same = rank_documents(documents(spark, texts()), labels.limit(0)).select("score").distinct().collect()
    assert [round(r.score, 6) for r in same] == [0.3]


def test_quality_is_learned_from_every_labelled_document(spark):
    # Features and labels made up for the test.
    draw = np.random.default_rng(3)
    x = draw.normal(size=(30_000, 14))
    good = draw.random(30_000) < 1 / (1 + np.exp(-2 * x[:, 0] - 1))
    rows = spark.createDataFrame([(bool(g), v) for g, v in zip(good, x.tolist())], "good boolean, x array<double>")
    model = learn_ranking(rows)
    z = model.features(x)
    assert model.mean == pytest.approx(x.mean(0), abs=1e-8) and model.spread == pytest.approx(x.std(0), abs=1e-5)
    assert model.threshold == pytest.approx(np.quantile(z @ model.weights, (~good).mean()), abs=1e-9)
    # At the best weights no change lowers the loss over all pairs, here counted one by one.
    s, slope = z @ model.weights, np.zeros(z.shape[1])
    for part in np.array_split(np.flatnonzero(good), 100):
        lost = 1 / (1 + np.exp(s[part][:, None] - s[~good]))
        slope += lost.sum(1) @ z[part] - lost.sum(0) @ z[~good]
    assert np.abs(slope / good.sum() / (~good).sum() - 1e-3 * model.weights).max() < 1e-3
