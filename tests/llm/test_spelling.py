"""Spelling groups against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from regstream.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("group", [4096, 8])
def test_groups_equal_those_of_all_pairs(spark, group, monkeypatch):
    rng = random.Random(1)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(500)}
    words |= {"long" * 30, "long" * 30 + "s", "long" * 29 + "lonk", "aaaaaa", "aaaaaaa", "aaaaaaaa"}
    counts = {word: 5 ** rng.randint(0, 6) + rng.randint(0, 1) for word in words}
    made = spark.createDataFrame([(w, n, 1, 2) for w, n in counts.items()], "word string, n long, near int, short int").repartition(3)
    monkeypatch.setattr(spelling, "TILE", 16)
    monkeypatch.setattr(spelling, "GROUP", group)
    near = spelling.near_words(made.select("word", "n"), group).select("word", "near").collect()
    assert len(near) == len(set(near))
    assert {tuple(r) for r in near} == {(a, b) for a in words for b in words if one_edit(a, b)}
    assert {tuple(r) for r in spelling.spelling_groups(made).collect()} == expected(counts)


def test_words_are_counted_after_losing_code_points(spark):
    rng = random.Random(7)
    texts = {k: " ".join(rng.choice(["Straße", "ÉCOLEs", "wonderful", "Xylophon×÷", "short", "ab'cdefghi"]) for _ in range(200)) for k in range(40)}
    texts |= {-1: None, -2: "", -3: "1234 ??", -4: "É" * 300}
    counts = Counter()
    for key, text in texts.items():
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{key}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 7 == 0 else run] += 1
    made = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, run int").repartition(2)
    rows = {tuple(r) for r in spelling.count_words(made, lose_every=7).collect()}
    assert rows == {(w, n) for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0
