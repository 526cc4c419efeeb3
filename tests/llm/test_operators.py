"""Each operator on small made-up tables with odd rows, against plain rules, and on an empty table."""

import hashlib
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from regstream.llm import additive_quality, byte_pairs, chat, exact_dedup, language, mixing, near_duplicates, perplexity, personal_data, toxicity

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = r"[^\x20\x09-\x0D]+"
EXTRA = ["label", "row", "size", "bucket", "text_id", "head"]


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 120))) for _ in range(60)]
    noise = ["".join(rng.choice(" \n\t'abstdmrevl1.é日@+-") for _ in range(rng.randint(1, 80))) for _ in range(60)]
    near = [plain[0] + " one more", plain[1], plain[1]]
    # Made-up personal data.
    private = ["a@b.c_d@e.f or 4111 1111 1111 1111", "1.2.3.4 +1 (555) 123-4567 999.1.1.1", "1" * 3000]
    return [None, "", " \n ", "x", "same line here\nsame line here\n" * 9, *plain, *noise, *near, *private, "long " * 20_000]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rows = [(k, text, ("en", "fr", None)[k % 3], ("b", "a", None)[k % 3], *range(6)) for k, text in enumerate(made_up_texts())]
    rows.append(rows[7])
    path = str(tmp_path_factory.mktemp("made") / "documents")
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{x} int" for x in EXTRA)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(120)] + [(5, None, None)], "doc_id long, quality int, toxic int")


def vocabulary():
    return byte_pairs.read_ranks(byte_pairs.default_vocabulary())


def test_tokens_equal_the_library_and_decode_exactly(documents):
    ranks = vocabulary()
    whole = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = dict(documents.select("doc_id", "text").collect())
    rows = byte_pairs.decode(byte_pairs.encode(documents, ranks), ranks).collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.ids == whole.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.bytes).decode() == (texts[row.doc_id] or "")


def test_quality_rules_equal_plain_counts(documents):
    texts = dict(documents.select("doc_id", "text").collect())
    rows = perplexity.quality_rules(documents).collect()
    assert len(rows) == documents.count()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(WORD, text)
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + i for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for i in range(8)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_kneser_ney_values_are_distributions():
    rng = np.random.default_rng(1)
    letters = rng.integers(97, 103, (5000, perplexity.ORDER))
    grams, counts = np.unique((letters << 8 * np.arange(perplexity.ORDER)).sum(axis=1), return_counts=True)
    model = perplexity.KneserNey(grams, counts)
    contexts = np.concatenate([grams[:200] >> 8, rng.integers(0, 1 << 8 * (perplexity.ORDER - 1), 200), [0]])
    values = model.logs(((contexts[:, None] << 8) + np.arange(256)).ravel()).reshape(-1, 256)
    assert np.allclose(np.exp(values).sum(axis=1), 1, atol=1e-4)


def test_perplexity_rejects_words_with_stray_symbols(spark):
    # Made-up prose, and the same kind of prose deliberately corrupted.
    rng = random.Random(5)
    parts = ["the", "ing", "er", "on", "an", "re", "ti", "es", "or", "ha", "st", "ed"]
    prose = lambda ends: " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) + rng.choice(ends) for _ in range(rng.randint(60, 200)))
    rows = [(k, prose(["&&&", "$$$", "%%%", "***", ""] if k % 10 == 0 else ["", "", "", "", ",", "."]), "en") for k in range(400)]
    kept = dict(perplexity.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).select("doc_id", "kept").collect())
    assert not any(kept[k] for k in range(0, 400, 10))
    assert sum(kept.values()) >= 350


def test_exact_duplicates_equal_a_grouping(documents):
    groups = {}
    for doc_id, text in documents.select("doc_id", "text").collect():
        groups.setdefault(text or "", []).append(doc_id)
    rows = exact_dedup.deduplicate(documents, exact_dedup.later_half(documents)).collect()
    assert sum(r.kept for r in rows) == len(groups)
    want = {doc_id: (max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc_id in ids}
    assert all((r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id] for r in rows)
    assert exact_dedup.distinct_documents(documents, exact_dedup.later_half(documents)).count() == len(groups)


@pytest.mark.parametrize("n", [1, 2, 50, 20_000])
def test_filter_holds_every_key_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    own = exact_dedup.FuseFilter.build(keys)
    assert own.contains(keys).all()
    assert own.contains(rng.integers(0, 1 << 63, 50_000, dtype=np.uint64)).mean() < 0.01


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(5)
    left = [" ".join(f"{w}{k}" for w in [*range(150), *range(50)]) for k in range(100)]
    right = [" ".join("zz" if rng.random() < 0.02 else w for w in text.split()) for text in left]
    both = [near_duplicates.signatures(*near_duplicates.shingles(near_duplicates.Texts(pa.array(x))), 100) for x in (left, right)]
    exact = near_duplicates.overlaps(pa.array(left), pa.array(right)).mean()
    assert abs((both[0] == both[1]).mean() - exact) < 0.03


def test_near_duplicates_share_a_class(documents):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    texts = dict(documents.select("doc_id", "text").collect())
    first = {text: k for k, text in sorted(texts.items(), reverse=True)}
    for k, text in texts.items():
        long = text is not None and len(text.split()) > 40 and first[text] == k and k < 65
        assert not long or rows[k].class_id == k
    again = [k for k, text in texts.items() if text and text.endswith(" one more")]
    size = len(texts[5].split())
    assert rows[again[0]].class_id == (5 if (size - 4) / (size - 2) >= 0.8 else again[0])


def test_signatures_rule_out_few_similar_pairs():
    n = near_duplicates.SLOTS
    assert sum(comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(n) if k / n < near_duplicates.LEAST) < 1e-5


def test_near_pairs_among_many_texts_of_one_template_are_found(spark):
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    template = words("t", 194)
    rows = [(k, " ".join(template + words(f"own{k}x", 26))) for k in range(400)]
    rows += [(k, " ".join(template + words(f"pair{k // 2}x", 4) + words(f"end{k}x", 22))) for k in range(400, 416)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("class_size > 1")
    assert sorted(r.doc_id for r in found.collect()) == list(range(400, 416))


def test_mix_meets_targets_and_limits(documents):
    rows = mixing.mix_plan(documents).collect()
    assert rows == mixing.mix_plan(documents).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert own[0].source_size == sum(r.size for r in own)
    assert all(r.taken <= 2 * r.size for r in rows)
    texts = {(r.text or "").strip() for r in mixing.mix_documents(documents, least=1.0).collect()}
    assert texts == {t for (t,) in documents.select(F.trim(F.regexp_replace("text", r"^\s+|\s+$", ""))).distinct().collect() if t}


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(s))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (_, pattern, ok) in enumerate(rules) for m in re.finditer(pattern, text) if ok(m[0])]
    return ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_tokens_keep_the_order_of_the_mix(spark, documents, tmp_path):
    path = str(tmp_path / "mix")
    mixing.mix_documents(documents, least=1.0).write.option("maxRecordsPerFile", 20).parquet(path)
    want = [r.doc_id for r in mixing.mix_documents(documents, least=1.0).collect()]
    rows = corpus_pipeline.tokenize(spark, spark.read.parquet(path), "").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(want)))
    assert [r.doc_id for r in rows] == want


def test_a_language_of_many_copies_has_a_sample(spark):
    copies = spark.range(60_000).select(F.concat(F.lit("texte "), (F.col("id") % 20).cast("string")).alias("text"), F.lit("fr").alias("lang"))
    assert len(language.language_samples(copies, 40_000)["fr"].splitlines()) == 20


def test_strict_personal_data_equals_plain_rules(documents):
    texts = dict(documents.select("doc_id", "text").collect())
    for row in personal_data.personal_data(documents).collect():
        want = plain_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))


def test_reply_trees_read_back(spark):
    # Made-up chat turns that quote the template's marks.
    marks = "\\### a:\n</turn>\n\\h ok"
    rows = [(1, 1, None, "user", marks, 1.0), (1, 2, 1, "assistant", "a", 2.0), (1, 3, 1, "assistant", marks, 5.0), (1, 4, 3, "us:\ner", None, 1.0), (None, 9, 7, None, "b", None)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id int, parent_id int, role string, text string, score double")
    made = chat.format_trees(messages).withColumn("turns", chat.read_turns(F.col("formatted"))).orderBy("conv_id", "rank").collect()
    assert [[tuple(t) for t in r.turns] for r in made] == [[("", "b")], [("user", marks), ("assistant", marks), ("us:\ner", "")], [("user", marks), ("assistant", "a")]]
    start, length = made[1].loss[0]
    assert made[1].formatted[start : start + length] == marks.replace("\\", r"\b").replace("### ", r"\h").replace("</turn>", r"\e")


def test_classifiers_and_language_find_planted_marks(spark):
    rng = random.Random(8)
    clean = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(60))
    rows = [(k, clean("abcdefg" if k % 2 else "nopqrst") + (" wretched" if k % 5 == 0 else "") + (" ###" * 20 if k % 4 == 0 else ""), ("x", "y")[k % 2]) for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 5 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    held = lambda df, want: np.mean([r.predicted == want(r.doc_id) for r in df.collect() if r.held_out])
    assert held(toxicity.toxicity(documents, labels), lambda k: int(k % 5 == 0)) > 0.95
    assert held(additive_quality.quality(documents, labels), lambda k: int(k % 4 != 0)) > 0.95
    found = language.identify_language(documents, language.language_samples(documents, 5000)).collect()
    assert np.mean([r.lang_pred == ("x", "y")[r.doc_id % 2] for r in found]) > 0.98


def test_odd_rows_get_scores(documents, labels):
    n = documents.count()
    for df in (toxicity.toxicity(documents, labels), additive_quality.quality(documents, labels)):
        rows = df.collect()
        assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
    found = language.identify_language(documents, language.language_samples(documents, 5000)).collect()
    assert len(found) == n and {r.lang_pred for r in found if r.doc_id in (0, 1, 2)} == {"und"}


def test_empty_tables_give_no_rows(documents, labels):
    none, unlabelled = documents.where("doc_id < 0"), labels.where("doc_id < 0")
    results = [
        byte_pairs.encode(none, vocabulary()), toxicity.toxicity(none, unlabelled), near_duplicates.near_duplicates(none), perplexity.quality_rules(none),
        personal_data.personal_data(none), additive_quality.quality(none, unlabelled), mixing.mix_plan(none), exact_dedup.deduplicate(none, exact_dedup.later_half(none)),
        language.identify_language(none, language.language_samples(none, 100)),
        chat.conversation_digests(none.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), "text")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
