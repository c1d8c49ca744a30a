"""Small document tables made up for the tests: copies, near copies, odd and empty texts."""

from __future__ import annotations

import random


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, token string, part int, size int"
WORD = r"[^\x20\x09-\x0D]+"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeioutnrsl") for _ in range(pick.randint(2, 7))) for _ in range(n)]


def texts() -> list[tuple[int, str | None]]:
    """Documents with one of each odd case, and a family of near copies larger than what counts as common."""
    base, passage = words(1, 120), words(2, 40)
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "ONE"), (6, "a b c d e"), (7, " x y é 漢字 " * 4)]
    rows += [(8, " ".join(base)), (9, " ".join(base).upper()), (10, "\n".join(base))]
    for k in range(60):
        near = list(base)
        for at in random.Random(k).sample(range(120), k % 6):
            near[at] = f"new{k}"
        rows.append((100 + k, " ".join(near)))
    rows += [(300 + k, " ".join(words(50 + k, 70) + passage + words(90 + k, 30))) for k in range(50)]
    rows += [(400, " ".join(passage * 3)), (401, "same " * 300), (402, " ".join(words(7, 30_000)))]
    return rows


def documents(spark, rows: list[tuple[int, str | None]]):
    """The rows with columns that operators use themselves, which must not disturb them."""
    return spark.createDataFrame([(d, t, "en", f"s{d % 3}" if d % 7 else None, len(t or ""), "x", "y", 1, 2) for d, t in rows], SCHEMA)
