"""Classes of near duplicates against the overlap of all pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from regstream.llm import near_duplicates


def multiset(text):
    words = text.split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def classes_of_all_pairs(texts, threshold):
    """The least key that links lead to, for each key."""
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    sets = [multiset(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if texts[i] == texts[j] or similarity(sets[i], sets[j]) >= threshold:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {k: find(k) for k in range(len(texts))}


def edited(rng, words, changes):
    words = list(words)
    for place in rng.sample(range(len(words)), changes):
        words[place] = f"new{rng.random()}"
    return words


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_classes_equal_those_of_all_pairs(spark, threshold):
    rng = random.Random(11)
    texts = ["", "one", "one two", "a b c d e", "a b c d e f", "x " * 50, "x " * 52, "x " * 200]
    for size in (40, 150):
        for _ in range(6):
            base = [f"w{rng.randint(0, 10**6)}" for _ in range(size)]
            texts += [" ".join(edited(rng, base, rng.randint(0, size // 15))) for _ in range(12)]
            texts.append(" ".join(base + base[: size // 5]))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = near_duplicates.near_duplicates(made, threshold).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes_of_all_pairs(texts, threshold)


def test_a_common_template_makes_no_pairs(spark):
    rng = random.Random(12)
    template = [f"t{k}" for k in range(174)]
    texts = [" ".join(template + [f"own{rng.random()}" for _ in range(26)]) for _ in range(400)]
    texts[7] = texts[3] + " more"
    assert 0.7 < similarity(multiset(texts[0]), multiset(texts[1])) < 0.8
    made = spark.createDataFrame([(k, k, t) for k, t in enumerate(texts)], "text_id long, class long, text string").repartition(3)
    pairs = near_duplicates.sharing_rare_shingles(made, 0.8).collect()
    assert {frozenset(p) for p in pairs} == {frozenset((3, 7))}
    rows = near_duplicates.near_duplicates(made.select(F.col("text_id").alias("doc_id"), "text")).where("class_size > 1").collect()
    assert {r.doc_id for r in rows} == {3, 7}


def test_a_large_group_is_held_together_by_few_links(spark, monkeypatch):
    rng = random.Random(13)
    base = [f"w{k}" for k in range(150)]
    texts = [" ".join(edited(rng, base, 2)) for _ in range(400)]
    links, components = [], near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda found: links.append(found.count()) or components(found))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.class_id for r in near_duplicates.near_duplicates(made).collect()} == {0}
    assert sum(links) < 10 * len(texts), links
