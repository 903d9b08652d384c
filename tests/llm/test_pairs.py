"""Duplicate searches against all pairs of small made-up rows, with nulls, ties and clashing column names."""

import random

import numpy as np
import pytest
import xxhash

from txnrisk.llm import embedding_dedup, line_dedup, passages, simhash

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean prism quartz ridge".split()


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def made_up_texts(seed, n):
    """Random texts, near copies of earlier ones, and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", "  \n\t", "one", "one", "a b c", "x " * 5000]
    while len(texts) < n:
        if rng.random() < 0.5:
            words = rng.choice([t for t in texts if t and len(t) > 50]).split(" ")
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
        else:
            texts.append("\n".join(" ".join(rng.choices(WORDS, k=rng.randint(3, 40))) for _ in range(rng.randint(1, 5))))
    return texts


def table(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, key string")


def test_simhash_groups_equal_all_pairs(spark):
    texts = made_up_texts(1, 150)
    prints = {}
    for i, t in enumerate(texts):
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_sliced_pairs_equal_all_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 5)).astype(np.uint64), axis=1)
    values, group = base[rng.integers(0, 40, 400)] ^ flips, np.sort(rng.integers(0, 9, 400))
    near = (np.bitwise_count(values[:, None] ^ values) <= radius) & (group[:, None] == group)
    found = {(a, b) for i, j in simhash.near_pairs(values, group, radius) for a, b in zip(i.tolist(), j.tolist())}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))))


def test_large_buckets_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rows = [(i, 1 << (i % 60)) for i in range(60)]
    links = simhash._links(spark.createDataFrame(rows, "rep long, fingerprint long"), 4).collect()
    pairs = [{r.src, r.dst} for r in links]
    assert set(components(range(60), lambda a, b: {a, b} in pairs).values()) == {0}


def test_repeated_lines_equal_all_pairs(spark):
    texts = made_up_texts(2, 120)
    lines = [(i, k, frozenset(x.lower().split())) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    removed = {i: [] for i in range(len(texts))}
    for n, (i, k, words) in enumerate(lines):
        if any(5 * len(words & other) >= 4 * len(words | other) for _, _, other in lines[:n]):
            removed[i].append(k)
    docs = table(spark, texts)
    repeats = line_dedup.repeated_lines(docs)
    assert {r.doc_id: sorted(r.lines) for r in repeats.collect()} == removed
    left = line_dedup.drop_repeats(docs, repeats)
    assert left.columns == docs.columns
    for r in left.collect():
        assert r.text == "\n".join(x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in removed[r.doc_id])


def test_repeated_lines_do_not_depend_on_id_ranges(spark, monkeypatch):
    docs = table(spark, made_up_texts(5, 120))

    def removed():
        return {r.doc_id: sorted(r.lines) for r in line_dedup.repeated_lines(docs).collect()}

    expected = removed()
    assert sum(map(len, expected.values())) > 10
    monkeypatch.setattr(line_dedup, "AGES", 1)
    assert removed() == expected


def test_only_the_rarest_words_of_lines_move(spark):
    """31 bytes for each of the words at which lines meet, a fifth of all."""
    lines = [" ".join(f"w{i * 7 + k}" for k in range(50)) for i in range(200)]
    docs = spark.createDataFrame([(1, 1, 1, "\n".join(lines).encode())], "id int, key long, age int, text binary")
    found = line_dedup._word_sets(docs, 1)
    met = line_dedup._meetings(found, line_dedup._rarity(found), 0.8, 4)
    moved = sum(len(x) for row in met.collect() for x in row[1:])
    assert moved == 31 * 200 * 11


def test_repeated_lines_of_one_or_two_words_go(spark):
    texts = ["他们在河边的小镇上住了很多年\nRead more\nfirst of all", "Read more\n \n他们在河边的小镇上住了很多年\nsecond to none"]
    repeats = line_dedup.repeated_lines(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_lines, sorted(r.lines)) for r in repeats} == {0: (3, []), 1: (3, [0, 2])}


def test_passages_equal_all_windows(spark):
    texts = made_up_texts(3, 100)
    split = [(t or "").split() for t in texts]
    seen = {}
    for i, words in enumerate(split):
        for k in range(len(words) - 6):
            seen.setdefault(tuple(words[k : k + 7]), []).append((i, k))
    gone = {(i, k + d) for places in seen.values() if len(places) > 1 for i, k in places for d in range(7)}
    for r in passages.remove_repeats(table(spark, texts), window=7).collect():
        words = split[r.doc_id]
        left = [w for k, w in enumerate(words) if (r.doc_id, k) not in gone]
        assert (r.n_words, r.n_removed, r.text) == (len(words), len(words) - len(left), " ".join(left))


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 24))
    vectors = [(base[rng.integers(12)] + rng.standard_normal(24) * rng.choice([0.0, 0.05, 0.14, 0.5])).tolist() for _ in range(160)]
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    labels = [None if i % 31 == 0 else i % 2 for i in range(len(vectors))]
    rows = list(zip(range(len(vectors)), vectors, labels))

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        if labels[a] is None or labels[a] != labels[b] or not x or not y or len(x) != len(y) or None in x + y:
            return False
        x, y = np.array(x), np.array(y)
        return bool(x.any() and y.any() and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98)

    expected = components(range(len(rows)), linked)
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = {i: sum(linked(i, j) for j in expected if j != i) for i in expected}
    assert sum(links.values()) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (links[i], expected[i], expected[i] == i) for i in expected
    }


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(docs).count() == 0
    assert line_dedup.repeated_lines(docs).count() == 0
    assert passages.remove_repeats(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(vectors).count() == 0
