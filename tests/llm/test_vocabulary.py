"""Token counts, spelling variants and phrases against plain versions of the same definitions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

from rows import documents, texts

from ratelake.llm.phrases import best_phrases
from ratelake.llm.spelling_variants import count_words, group_variants
from ratelake.llm.token_counts import count_tokens


def odd_texts():
    pick = random.Random(5)
    letters = ["a", "B", "é", "é", "İ", "ß", "漢", "字", "1", "²", "_", "'", "'s", "'LL", ".", ",", "!?", "<|endoftext|>", "<|startoftext|>",
               "<|ENDOFTEXT|>", "<", "|", " ", "  ", "\n", "\t", "\r\n", " ", "\x85", "\x1c", " ", "🙂", "́", "\x00", "\x0b", "\x0c", "it's", "don't."]
    return [(1_000 + k, "".join(pick.choices(letters, k=pick.randint(1, 40)))) for k in range(400)]


def test_token_counts_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = texts() + odd_texts() + [(5_000, " " * 100_000 + "x" * 100_000 + ".")]
    want = {d: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in rows}
    for most_known in (0, 50, 1_000_000):
        got = count_tokens(documents(spark, rows + rows[:9]), path, most_known).collect()
        assert len(got) == len(rows) + 9 and {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert count_tokens(documents(spark, []), path).count() == 0


def variants(counts):
    """Form, root, near words and the form's count of each word, from all strings with one edit."""
    letters = {c for word in counts for c in word}
    near = {}
    for word in counts:
        cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        edited = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if len(b) >= k}
        near[word] = sorted((-counts[v], v) for v in edited if v in counts and v != word)
    form = {w: v[0][1] if v and -v[0][0] >= 5 * counts[w] else None for w, v in near.items()}
    root = dict(form)
    for word in counts:
        root[word] = word
        while form[root[word]]:
            root[word] = form[root[word]]
    return {w: (form[w], root[w], counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def variants_found(words, **options):
    rows = group_variants(words, **options).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def test_variants_match_all_edits(spark):
    pick = random.Random(3)
    words = {"".join(pick.choices("aabé", k=pick.randint(6, 11))): 5 ** pick.randint(1, 6) for _ in range(1_500)}
    long = "".join(pick.choices("xyzÿ", k=3_000))
    words |= {long: 900, long[:1_500] + long[1_501:]: 30, long + "x": 5, long[:40]: 7, "a" * 6: 5, "a" * 7: 25, "a" * 8: 125}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert variants_found(table) == variants(words)
    short = {"".join(pick.choices("abc", k=pick.randint(3, 6))): 5 ** pick.randint(1, 6) for _ in range(300)}
    assert variants_found(spark.createDataFrame(list(short.items()), "word string, n long"), least_letters=3) == variants(short)
    assert variants_found(table.limit(0)) == {}


def test_words_of_texts_with_damaged_letters(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    want = Counter()
    for doc, text in docs.collect():
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            want[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    counted = count_words(docs, damaged=199)
    assert {r.word: r.n for r in counted.collect()} == want
    assert variants_found(counted) == variants(want)


def phrases(rows, least, best):
    """The best phrases of each language from counts of all phrases."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(found)
            f.update((lang or "und", tuple(found[k : k + size])) for size in (1, 2, 3, 4) for k in range(len(found) - size + 1))
    f = {key: a for key, a in f.items() if a >= least}
    dropped = set()
    for (lang, phrase), around in f.items():
        parts = {phrase[j:k] for j in range(len(phrase)) for k in range(j + 2, len(phrase) + 1)} - {phrase}
        dropped |= {(lang, p) for p in parts if 100 * around >= 80 * f[lang, p]}
    scored = []
    for (lang, phrase), a in f.items():
        if len(phrase) > 1 and (lang, phrase) not in dropped:
            cuts = [(f[lang, phrase[:k]], f[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((2_000_000 * a // (c[0] + c[1]), k, c) for k, c in enumerate(cuts))
            scored.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= best:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def test_phrases_match_plain_counts(spark):
    pick = random.Random(9)
    parts = ["the", "The", "of", "new", "york", "city", "é", "漢字", " \t", ".", ",\n", "\x0b", "x"]
    rows = [(pick.choice(["en", "fr", None]), " ".join(pick.choices(parts, weights=range(len(parts), 0, -1), k=60))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), ("fr", " .. "), (None, "one"), ("de", "only once"), ("en", "new york city " * 5_000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for part_words, best in ((2_000, 40), (10**9, 10**6)):
        got = [tuple(r) for r in best_phrases(docs, 5, best, part_words=part_words).collect()]
        assert sorted(got) == sorted(phrases(rows, 5, best))
    assert best_phrases(docs.limit(0)).count() == 0


def test_phrases_of_documents(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("lang", "text")
        assert sorted(map(tuple, best_phrases(docs).collect())) == sorted(phrases(docs.collect(), 30, 2_000))
