"""Operators on single texts and on sources: exact rules, round trips and held-out accuracy, on made-up rows."""

import base64
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnrisk.llm import byte_pair, html_text, jobs, language, mixing, quality, text_model

# The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoder(spark):
    return jobs.load_encoder(spark)


def test_tokens_equal_a_reference_encoder_and_decode_back(encoder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MULTILINGUAL_RANKS), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    alphabets = ["ab", "thern don", "it's 10% \n\t", "éüß漢字🙂́ 𝒳", "\x1c\x85\xa0 \x0b", "aaa!!..", "<|endoftext|> "]
    for n in range(3000):
        text = "".join(rng.choices(rng.choice(alphabets), k=2000 if n % 100 == 0 else rng.randint(0, 30)))
        ids = encoder.encode(text).tolist()
        assert ids == other.encode_ordinary(text)
        assert encoder.decode(ids) == text


def test_encoding_keeps_rows_and_other_columns(spark, encoder):
    rows = [(1, "a word", "x"), (1, "a word", "x"), (2, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = byte_pair.decode(byte_pair.encode(docs, encoder), encoder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.decoded) for r in out] == [(1, "a word", "a word")] * 2 + [(2, None, ""), (3, "", "")]
    assert out[2].ids == out[3].ids == []


def test_repeated_words_equal_all_windows(spark):
    rng = random.Random(6)
    texts = [None, "", "a " * 100] + [" ".join(rng.choices("pqrst", k=rng.randint(5, 400))) for _ in range(60)]
    texts += [" ".join(["u", "v", "w", "x", "y", "z", "1", "2", "3"] * 2), "#a $b\n#a $b\n \n#a"]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for r in judged:
        text = texts[r.doc_id] or ""
        words = text.split()
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + d for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for d in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))
    notice = own(999, 40)
    rows = [(i, f"{own(i, 60)}\n{notice}", "a") for i in range(60)]  # boilerplate, enough own text
    rows += [(100 + i, f"{own(i, 5)}\n{notice}", "a") for i in range(60)]  # little own text
    rows += [(200, f"{own(200, 30)}\n{notice}", "b")]  # the line is rare on this host
    rows += [(300 + i, own(300, 50) + "\n" + own(301, 50), "a") for i in range(80)]  # copies are no boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good(docs, quality.judge_documents(docs)).collect()}
    assert set(kept) == {*range(60), 200, *range(300, 380)}
    assert kept[3] == own(3, 60) and notice in kept[200]


def made_up_line(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=6)) for _ in range(n))


def test_shared_lines_are_common_however_little_else_a_document_has(spark):
    rng = random.Random(10)
    shared = [made_up_line(rng, 10) for _ in range(10)]
    rows = [(i, "\n".join([*shared, made_up_line(rng, 10)]), "a") for i in range(200)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.common_lines == list(range(10)) and not r.kept for r in judged)


@pytest.mark.parametrize("n", [300, 3000])
def test_the_verdict_does_not_change_as_a_corpus_grows(spark, n):
    """Many short lines that differ between documents do not make the documents copies of each other."""
    rng = random.Random(15)
    shared = [made_up_line(rng, 10) for _ in range(2)]
    vocabulary = made_up_line(rng, 300).split()
    rows = [(i, "\n".join([*shared, *(" ".join(rng.choices(vocabulary, k=5)) for _ in range(6))]), "a") for i in range(n)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.common_lines == [0, 1] and r.kept for r in judged)


@pytest.mark.parametrize("n_lines, n_words, edits", [(4, 10, 1), (8, 8, 1), (3, 60, 4)])
def test_near_copies_count_as_one_document(spark, n_lines, n_words, edits):
    rng = random.Random(11)
    original = [made_up_line(rng, n_words).split() for _ in range(n_lines)]
    rows = []
    for i in range(1000):
        copy = [list(line) for line in original]
        line = rng.choice(copy)
        for at in rng.sample(range(n_words), edits):
            line[at] = made_up_line(rng, 1)
        rows.append((i, "\n".join(map(" ".join, copy)), "a"))
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.common_lines is None and r.kept for r in judged)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(7)
    sizes = {"a": 3000, "b": 300, "c": 900, None: 200}
    rows = [(i, "w " * rng.randint(0, 40), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs)
    out = mix.join(docs, "doc_id").collect()
    total = {s: sum(r.size for r in out if r.source == s) for s in sizes}
    targets = {r.source: r.target for r in out}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    # Share by weight again until no source is over twice its size.
    expected, open_sources, left = {}, set(sizes), 1.5 * sum(total.values())
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 2 * total[s]}
        for s in full or open_sources:
            expected[s] = 2 * total[s] if full else share * weights[s]
        left -= sum(expected[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s in sizes:
        assert math.isclose(targets[s], expected[s], rel_tol=1e-9)
        assert abs(sum(r.taken for r in out if r.source == s) - expected[s]) <= 40
    assert all(r.taken in (0, r.size, 2 * r.size) for r in out)
    taken = Counter(r.doc_id for r in mixing.take_mix(docs, mix).collect())
    assert taken == Counter({r.doc_id: r.copies for r in out if r.copies})


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(8)
    parts = {"xx": "ka lo mi ten ru sha".split(), "yy": "strug ber glo wicht pfa zer".split()}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(["xx", "yy"], k=200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, "xx"), (901, "12 %", "xx"), (902, "", None)], docs.schema)
    profiles = language.learn_profiles(docs.filter("doc_id < 100"))
    out = language.identify(docs.filter("doc_id >= 100").union(odd), profiles).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in out)


def test_page_text_is_the_article_alone():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; tail</h1><p>First  long paragraph with
    <b>bold</b> words that says a lot about its matter.<p>Short.<script>var t = "</p>";</script><div class="ad">Buy</div>
    <p>Another long paragraph that ends the whole story &lt;here&gt;.</p><section id="comments"><p>Nice!</p></section></article>
    <aside>More</aside><form>Name</form><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == [
        "Head & tail",
        "First long paragraph with bold words that says a lot about its matter.",
        "Short.",
        "Another long paragraph that ends the whole story <here>.",
    ]
    assert html_text.main_text(None) == html_text.main_text("<nav>Menu</nav>") == html_text.main_text("<p") == []


def test_page_text_holds_all_sections_and_the_title():
    long, short = ["long words " * 55 + str(i) for i in range(5)], ["short words " * 6 + str(i) for i in range(20)]
    sections = "".join(f"<section>{''.join(f'<p>{x}</p>' for x in part)}</section>" for part in (long, short))
    expected = ["Title", *long, *short]
    menu = "<nav><a href=x>Menu</a></nav>"
    for tag in ("article", "main", "div class=post-content", "div"):
        page = f"<body>{menu}<{tag}><h1>Title</h1>{sections}</{tag.split()[0]}><footer>me</footer></body>"
        assert html_text.main_text(page) == expected


@pytest.mark.parametrize(
    "wrapper", ["div class='content-sidebar-wrap'", "div class='page has-sidebar'", "div id=no-comments", "form", "div class=sidebar"]
)
def test_page_text_is_found_in_any_wrapper(wrapper):
    text = "A paragraph that says a lot about its matter. " * 5
    for tag in ("article", "div"):
        inner = f"<nav>Menu</nav><{tag}><p>{text}</p><p>{text}</p></{tag}><div class='comments-area'><p>Nice!</p></div>"
        page = f"<body><{wrapper}>{inner}</{wrapper.split()[0]}><footer>me</footer></body>"
        assert html_text.main_text(page) == [text.strip()] * 2


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_keeps_links_and_marked_words_of_an_article(tag):
    text = "A paragraph that says a lot about its matter. " * 5
    title, sentence = "<h1><a href=x>The title</a></h1>", "<p>We <span class='share'>share</span> it.</p><a class='share'>Share</a>"
    sources = "<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>" if tag == "article" else ""
    page = f"<body><nav>Menu</nav><{tag}>{title}<p>{text}</p>{sentence}<p>{text}</p>{sources}</{tag}><footer>me</footer></body>"
    expected = ["The title", text.strip(), "We share it.", text.strip()]
    assert html_text.main_text(page) == expected + (["First source", "Second source"] if sources else [])


def test_smoothed_ratios_tell_unnamed_menus_from_text(monkeypatch):
    menu = "".join(f"<div><a href={i}>Entry {i}</a></div>" for i in range(20))
    text = "".join(f"<div>{'A line that says a lot about its matter. ' * 6}{i}</div>" for i in range(8))
    page = f"<body>{menu}<h1>About</h1><div><a href=t>The title</a></div>{text}{menu}</body>"
    blocks = html_text.main_text(page)
    assert blocks[:2] == ["About", "The title"] and len(blocks) == 10
    monkeypatch.setattr(html_text, "SIGMA", 0.1)
    assert html_text.main_text(page) != blocks


def test_deeply_nested_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert html_text.main_text("<div><b>" * depth + "Deep text.</p>" * 3 + "</i>" * depth) == ["Deep text."] * 3
        return time.process_time() - start

    assert seconds(50_000) < 20 * seconds(10_000) + 1


def test_page_texts_keep_rows_and_other_columns(spark):
    rows = [(1, None, "x"), (1, "", "y"), (2, "<p>One &lt; two", None), (2, "<p>One &lt; two", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, ""), (1, ""), (2, "One < two"), (2, "One < two")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_scores_count_exactly_and_prefer_likely_words(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "te"], k=rng.randint(1, 4)))
    rows = [(i, " ".join(word() for _ in range(50)), i % 5 > 0) for i in range(300)]
    rows += [(900, None, False), (901, "", True), (902, "kalomite " * 30, False), (903, "xqzw#vkj " * 30, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base boolean")
    out = {r.doc_id: r for r in text_model.score_texts(docs, docs["base"]).collect()}
    counts = Counter(w for _, t, learn in rows if learn for w in [*(t or "").split(), "\n"])
    total = sum(counts.values())
    for i, text, _ in rows:
        tokens = [*(text or "").split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(out[i].base_score, base, rel_tol=1e-9)
    assert out[902].score > out[903].score


def test_scores_learn_from_the_order_of_words(spark):
    rng = random.Random(4)
    names = [f"w{i}" for i in range(60)]

    def walk():
        at, found = rng.randrange(60), []
        for _ in range(80):
            at = (7 * at + rng.randrange(3)) % 60
            found.append(names[at])
        return found

    texts = [walk() for _ in range(1500)]
    rows = [(i, " ".join(text), i >= 100) for i, text in enumerate(texts)]
    rows += [(-i, " ".join(rng.sample(text, len(text))), False) for i, text in enumerate(texts[:100]) if i]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base boolean")
    out = {r.doc_id: r for r in text_model.score_texts(docs, docs["base"]).filter("NOT learned").collect()}
    assert all(out[i].score > out[-i].score and out[i].score > out[i].base_score for i in range(1, 100))


def test_text_model_gives_all_continuations_one_probability_in_total():
    rng = random.Random(8)
    counts = np.array([5, 900, 1, 44, 300, 7, 7])
    mixer = text_model.TextMixer(counts, 1 << 8)
    texts = [[rng.randrange(7) for _ in range(40)] for _ in range(30)]
    slots = [(at * 2 + bits).ravel() for at, _, bits, _ in mixer.contexts(texts)]
    seen = np.bincount(np.concatenate(slots), minlength=2 * 3 * (1 << 8))
    mixer.set_counts(seen.reshape(-1, 2))
    mixer.learn(texts)
    for before in ([], [3], [1, 4], [6, 0, 2]):
        given = mixer.log10([before])[0]
        assert math.isclose(sum(10 ** (mixer.log10([[*before, i]])[0] - given) for i in range(7)), 1, rel_tol=1e-4)


def test_scores_of_empty_tables_and_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    untrained = text_model.score_texts(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in untrained) == [(1, 3, 0), (1, 3, 0), (2, 1, 0)]
    assert all(math.isfinite(r.score) for r in untrained)
    assert text_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_text_weights_are_learned_from_every_training_text(spark):
    texts = [" ".join("ab"[(i >> k) & 1] for k in range(5)) for i in range(32)]
    tokens = [[*text.encode().split(), text_model.END] for text in texts]
    place = {text_model.END: 1, b"a": 2, b"b": 3}
    counts = np.array([1, *(sum(t.count(word) for t in tokens) for word in place)])
    rows = spark.createDataFrame([(text.encode(),) for text in texts], "text binary")
    mixer = text_model.train_on_texts(rows, place, counts)
    assert mixer.refined.sum() == sum(mixer.lengths[place[word]] for t in tokens for word in t)
