"""Near copies, repeated passages and fingerprints against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from rows import WORD, documents, texts, words

from ratelake.llm.multiset_hash import compare_edits, fingerprints, likeness
from ratelake.llm.ngram_join import one_of_each_group, similar_documents
from ratelake.llm.repeated_passages import remove_repeated_passages
from ratelake.llm.words import find_words


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(WORD, lower)
    return {tuple(found[k : k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()


def components(rows):
    sets = {d: shingles(t) for d, t in rows}
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def test_components_match_all_pairs(spark):
    rows = texts()
    docs = documents(spark, rows + rows[:12])
    got = similar_documents(docs).collect()
    assert len(got) == len(rows) + 12
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows)
    kept = {r.doc_id for r in one_of_each_group(docs).collect()}
    assert kept == {d for d, (_, c) in components(rows).items() if d == c}


def test_weaker_links_are_found_too(spark):
    # The first of each pair is the start of the second, 200 of its 480 shingles.
    rows = [(2 * k + half, " ".join(words(k, 204 + 280 * half))) for k in range(60) for half in (0, 1)]
    got = {r.doc_id: r.component_id for r in similar_documents(documents(spark, rows), like=40).collect()}
    assert got == {d: d - d % 2 for d, _ in rows}
    with pytest.raises(ValueError):
        similar_documents(documents(spark, rows), like=20)


def test_one_row_stays_of_a_document_loaded_twice(spark):
    rows = [(1, "some words of a text"), (2, None), (3, "other words in this one"), (3, "and a second text of it")]
    kept = one_of_each_group(documents(spark, rows + rows[:3])).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted((d, t or "") for d, t in rows)


def test_passages_match_all_windows(spark):
    rows = texts()
    seen, want = set(), {}
    for doc, text in sorted(rows):
        found, covered = re.findall(WORD, text or ""), set()
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            covered |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = (len(found), len(covered), " ".join(w for k, w in enumerate(found) if k not in covered).encode())
    got = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in got} == want


def test_edited_copies_are_those_of_the_next_document(spark):
    rows = sorted(((d, t or "") for d, t in texts()), reverse=True)
    got = {r.doc_id: r for r in compare_edits(documents(spark, texts())).collect()}
    for k, (doc, text) in enumerate(rows):
        third, after = len(text) // 3, rows[(k + 1) % len(rows)][1]
        edited = text[: len(text) - third] + after[:third]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[doc].fingerprint == got[doc].edited_fingerprint) == (text == edited)
    assert compare_edits(documents(spark, rows[:1])).first().near_next == 1.0


def test_fingerprints_add_up_and_ignore_order():
    a, b = "first words here\n", "others follow in this one\n"
    both, turned, one, other = fingerprints(pa.array([a + b, b + a, a, b]))
    assert (both == turned).all() and (both[:4] == one[:4] + other[:4]).all()
    assert np.array_equal(likeness(both[None], turned[None]), [1.0])


def test_fingerprints_ignore_which_paragraph_is_last():
    lines = ["", "  indented line", "", *(" ".join(words(k, 40)) for k in range(6))]
    prints = fingerprints(pa.array(["\n".join(lines[k:] + lines[:k]) for k in range(len(lines))]))
    assert (prints == prints[0]).all()
    fewer, more, apart = fingerprints(pa.array(["a\nb", "a\n\nb", "ab"]))
    assert (fewer != more).any() and (fewer != apart).any()


def test_fingerprints_tell_the_order_within_a_paragraph():
    """Parts of a long paragraph may not change places unnoticed, whatever parts the likeness is estimated from."""
    parts = [" ".join(words(k, 30)) for k in range(5)]
    one, other = fingerprints(pa.array([" ".join(parts), " ".join(parts[::-1])]))
    assert (one[:4] != other[:4]).all()


def test_words_that_follow_a_pattern_hash_apart():
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    assert len(set(find_words(pa.array([f"{a} {b}"])).hashes())) == 2


def test_empty_tables(spark):
    none = documents(spark, [])
    for operator in (similar_documents, remove_repeated_passages, compare_edits, one_of_each_group):
        assert operator(none).count() == 0
