"""Personal data, importance resampling and ranked search against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import lexical_search, personal_data, resampling

DOCS = "doc_id long, text string, rank string, _place int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    rows = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts and {r["rank"] for r in rows} <= {"x"}
    return [[(s["kind"], s["start"], s["end"]) for s in r["personal_data"]] for r in rows]


def test_proven_kinds_equal_plain_patterns(spark):
    rng = random.Random(3)
    alphabets = ["a@b.c", "1.2 -", "ab1@.-_%é", "+12 ()-.", "0123456789", "25.0", "🙂1.1@a\n"]
    texts = [None, "", "4111 1111 1111 1111 or 4111111111111112", "1.2.3.4 " * 300]  # made-up numbers
    texts += ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 150))) for _ in range(1500)]
    for text, spans in zip(texts, found(spark, texts)):
        plain = [(k, m.start(), m.end()) for k, p in FORMS.items() for m in re.finditer(p, text or "") if valid(k, m.group())]
        assert [s for s in spans if s[0] in FORMS] == plain


def test_added_kinds_need_their_checksum_or_a_word_nearby(spark):
    # Made-up numbers in valid forms.
    texts = [
        "pay to GB82 WEST 1234 5698 7654 32 THE END",
        "pay to GB83 WEST 1234 5698 7654 32",
        "call me: 415-555-2671",
        "part 415-555-2671",
        "my SSN is 123-45-6789" + " and more" * 20 + " 123-45-6789",
    ]
    assert found(spark, texts) == [
        [("iban", 7, 34)], [], [("local_phone", 9, 21)], [], [("national_id", 10, 21)]
    ]


@pytest.mark.parametrize("text", ["a" * 300_000, "a@" + ".a" * 150_000, "1 " * 150_000, "+1" + " " * 300_000])
def test_long_runs_take_time_in_proportion(spark, text):
    assert found(spark, [text]) == [[]]


def corpus(rng, n):
    vocabulary = [a + b for a in ("the", "Of", "ñu", "x1", "q") for b in ("", "A", "b", "Ö", "9")]
    texts = [" ".join(rng.choices(vocabulary, weights=range(25, 0, -1), k=rng.randint(0, 60))) for _ in range(n)]
    return [None, "", "--- ...", "the " * 5000, *texts, *texts[:40]]


def rows_of(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, None, 7) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def test_drawn_documents_and_ranks_equal_a_plain_sort(spark):
    rng = random.Random(4)
    texts, target = corpus(rng, 600), ["the Of the", None, "ñu ñuA x1 x1"]
    out = resampling.resample(rows_of(spark, texts).repartition(5), rows_of(spark, target), percent=30, seed=9, buckets=50, longest=2)

    def features(text):
        own = words(text)
        return [zlib.crc32(f.encode()) % 50 for f in own + [" ".join(p) for p in zip(own, own[1:])]]

    a, b = (Counter(f for t in side for f in features(t)) for side in (texts, target))
    s, t = a.total(), b.total()
    expected = {}
    for i, text in enumerate(texts):
        own = features(text)
        gains = [math.floor(1000 * math.log((b[f] + 1) * (s + 50) / ((a[f] + 1) * (t + 50)))) for f in own]
        drawn = (int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gains) // len(own) if own else 0
        expected[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(drawn))), None]
    ranked = sorted((i for i in expected if len(words(texts[i])) >= 20), key=lambda i: (-expected[i][2], i))
    for place, i in enumerate(ranked[: 30 * len(ranked) // 100]):
        expected[i][3] = place + 1
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in out.collect()} == expected


def test_equal_rows_are_spread_and_ranked_once_each(spark):
    text = "one two three four five " * 5
    docs = rows_of(spark, [text] * 500, [8] * 480 + [None] * 20).repartition(3)
    ranks = [r["rank"] for r in resampling.resample(docs, docs.limit(0), percent=50, seed=1).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 251)) and len(ranks) == 500


def test_sampling_and_search_take_empty_tables(spark):
    empty, some = rows_of(spark, []), rows_of(spark, ["a few words"])
    assert resampling.resample(empty, some, percent=10, seed=1).count() == 0
    assert resampling.resample(some, empty, percent=10, seed=1).collect()[0]["rank"] is None
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search_items(empty, items).count() == 0
    assert lexical_search.search_items(some, items.limit(0)).count() == 0


def scores(texts, items):
    """(item, document, score) above 0, by the formula."""
    held = [Counter(words(t)) for t in texts]
    n, length = sum(bool(c) for c in held), sum(c.total() for c in held)
    df = Counter(w for c in held for w in c)
    for i, item in enumerate(items):
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in set(words(item))}
        for d, c in enumerate(held):
            m = 10 + 90 * c.total() * n // length
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score:
                yield i, d, score


@pytest.mark.parametrize("block_chars", [100, 200_000])
def test_search_equals_scoring_every_pair(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(lexical_search, "BATCH_DOCS", 100)
    rng = random.Random(5)
    texts = corpus(rng, 700)
    items = [" ".join(rng.choices(words(" ".join(filter(None, texts[9:50]))), k=rng.randint(1, 9))) for _ in range(12)]
    items += [None, "", "nowhere", "the the THE"]
    queries = rows_of(spark, items).withColumnRenamed("doc_id", "item_id")
    out = lexical_search.search_items(rows_of(spark, texts).repartition(3), queries.union(queries), k=7)
    best = {}
    for i, d, score in scores(texts, items):
        best.setdefault(i, []).append((-score, d))
    expected = {(i, r + 1, d, -s) for i, found in best.items() for r, (s, d) in enumerate(sorted(found)[:7])}
    assert {tuple(r) for r in out.collect()} == expected and out.count() == len(expected)


def test_pairs_of_nodes_are_left_out(spark):
    """The search scores only a small part of all pairs once good documents are known."""
    import numpy as np

    rng = np.random.default_rng(1)
    levels = [rng.random((512, 40)) * (rng.random((512, 40)) < 0.1)]
    levels[0][:16] = 1.0
    while len(levels[-1]) > lexical_search.FANOUT:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), lexical_search.FANOUT)))
    levels = [np.floor(level * 1000) for level in levels]
    offered = []
    best = lexical_search.Best(1, 3)
    best.add(0, np.array([30_000] * 3), np.array([900, 901, 902]))
    plain_add = best.add
    best.add = lambda item, scored, names: (offered.append(len(scored)), plain_add(item, scored, names))
    lexical_search.search(lexical_search.ItemTree([np.arange(40)], [0]), np.ones(40), levels, np.arange(512), best)
    assert sum(offered) == 16 and best.names[0].tolist() == [0, 1, 2]


def test_rows_without_id_are_found_last_among_equals(spark):
    docs = rows_of(spark, ["red house", "red house", "blue"], [None, 4, 5])
    items = spark.createDataFrame([(1, "house")], "item_id long, text string")
    out = lexical_search.search_items(docs, items).orderBy("rank").select("doc_id", F.col("rank"))
    assert [tuple(r) for r in out.collect()] == [(4, 1), (None, 2)]
