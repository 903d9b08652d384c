"""Quality rules for documents: repetition within a text, and lines that a host puts on many documents.

Lines are normalised and hashed, and for every line the distinct documents of its
host are counted.  Lines above the limit are boilerplate and are removed; a
document that has too little left is rejected.

Copies of a document would make all its lines look common, so copies and near
copies count as one document.  Whole documents are compared, by their sets of
distinct words: two of one host are near copies if `NEAR` of all words that either
has are in both.  Documents that share most lines but have a sentence of their own
stay apart, however many there are.  A set is held as its `SKETCH` smallest word
hashes, which is exact for most documents and a fair sample of longer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.lines import WORD, drop_lines, has_word, let, lines, row_key, words
from txnrisk.operators.components import connected_components
from txnrisk.session import shared_dir, stored

WINDOW_WORDS = 8
SYMBOLS = r"[#*$%&|<>]+"
# Similarity of near copies, between a document with one new word in 40 (0.9) and one with a new word in 10 (0.83).
NEAR = 0.87
SKETCH = 256
# Documents are compared if two neighbours agree among this many smallest hashes.
NEIGHBOURS = 8
# Up to this many documents (8 bytes each) are listed in a broadcast to pick out their sketches.
BROADCAST_DOCUMENTS = 1_000_000
# Texts with longer words on average are written without spaces, and their signs are compared instead.
LONGEST_WORDS = 15
# The parts of a text that is written without spaces.
SIGNS = r"[\x21-\x7E]+|[^\x00-\x7F]"


def repeated_words(all_words: Column) -> Column:
    """Words covered by windows of 8 words that occur twice or more in the text."""
    size = F.size(all_words)
    hashes = F.when(
        size >= WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(1), size - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(all_words, i, F.lit(WINDOW_WORDS)))
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(
            in_order,
            lambda s: F.filter(
                s, lambda w, i: (F.get(s, i - 1)["hash"] == w["hash"]) | (F.get(s, i + 1)["hash"] == w["hash"])
            ),
        )
        return let(F.sort_array(F.transform(again, lambda w: w["at"])), covered)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(F.lit(0)))


def _normal(line: Column) -> Column:
    """A line in lower case, with every digit as 0 and single spaces."""
    return F.btrim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), r"[\x20\x09-\x0D]+", " "))


def _sketch(normal_lines: Column) -> Column:
    """The smallest hashes of the distinct words of a text's normalised lines, in order."""

    def parts(text: Column) -> Column:
        spaced = F.split(text, " ")
        signs = F.regexp_extract_all(text, F.lit(SIGNS), F.lit(0))
        return F.when(F.length(text) <= F.size(spaced) * (LONGEST_WORDS + 1), spaced).otherwise(signs)

    found = let(F.array_join(normal_lines, " "), parts)
    return F.slice(F.sort_array(F.array_distinct(F.transform(found, lambda word: F.hash(word)))), 1, SKETCH)


def _similarity(a: Column, b: Column) -> Column:
    """The share of common words among all words of two sketches, as far as both reach."""
    none = F.lit(2**31 - 1)
    ends = [F.when(F.size(x) == SKETCH, F.array_max(x)).otherwise(none) for x in (a, b)]

    def compare(end: Column) -> Column:
        own = [F.filter(x, lambda h: h <= end) for x in (a, b)]
        shared = F.size(F.array_intersect(*own))
        return shared / (F.size(own[0]) + F.size(own[1]) - shared)

    return let(F.least(*ends), compare)


def _sketches(measured: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The sketches of the wanted documents, once each; only these are moved while a list of their numbers is small."""
    if wanted.count() <= BROADCAST_DOCUMENTS:
        wanted = F.broadcast(wanted)
    found = measured.select("document", "sketch").join(wanted, "document", "left_semi")
    return found.groupBy("document").agg(F.first("sketch").alias(name))


def _near_copies(measured: DataFrame, involved: DataFrame) -> DataFrame:
    """Rows (node, component) for the involved documents that are near copies of another one of their site.

    Of the documents that share a key, each is compared with the lowest only, so work
    grows with the documents and not with their pairs.
    """
    low = F.slice("sketch", 1, NEIGHBOURS)
    keys = let(low, lambda x: F.transform(F.slice(x, F.lit(2), F.size(x)), lambda h, i: F.xxhash64("site", F.get(x, i), h)))
    keyed = measured.select("document", F.explode(keys).alias("near"))
    lowest = keyed.groupBy("near").agg(F.min("document").alias("low"), F.max("document").alias("high")).filter("low != high")
    pairs = keyed.join(lowest, "near").filter("document != low").select("document", "low").distinct()
    pairs = stored(pairs.join(involved, "document", "left_semi"), "likely_copies")
    for end, name in (("document", "own"), ("low", "other")):
        wanted = pairs.select(F.col(end).alias("document")).distinct()
        pairs = pairs.join(_sketches(measured, wanted, name).withColumnRenamed("document", end), end)
    return connected_components(pairs.filter(_similarity(F.col("own"), F.col("other")) >= NEAR), "document", "low")


def _common_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """Rows (at, common): sites, and hashes of lines on more than `max_documents` of their distinct documents."""
    seen = measured.select("site", "document", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"]))).alias("hash"))
    seen = seen.distinct()
    often = seen.groupBy("site", "hash").count().filter(F.col("count") > max_documents).select("site", "hash")
    hits = stored(seen.join(often, ["site", "hash"]), "common_lines")
    involved = hits.select("document").distinct()
    copies = _near_copies(measured, involved)
    return (
        hits.join(copies, F.col("document") == F.col("node"), "left")
        .select("site", "hash", F.coalesce("component", "document").alias("identity"))
        .distinct()
        .groupBy(F.col("site").alias("at"), F.col("hash").alias("common"))
        .count()
        .filter(F.col("count") > max_documents)
    )


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document with its measures and, for every line with a word, (place, hash, words)."""
    text = F.col(f"`{text_col}`")
    split = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{host_col}`").alias("host"),
        row_key(id_col, text_col).alias("key"),
        F.coalesce(text, F.lit("")).alias("text"),
        words(text).alias("words"),
        F.filter(
            F.transform(lines(text), lambda line, i: F.struct(i.alias("place"), line.alias("line"))),
            lambda x: has_word(x["line"]),
        ).alias("lines"),
    ).withColumn("normal", F.transform("lines", lambda x: _normal(x["line"])))
    plain = F.transform("lines", lambda x: x["line"])

    def entry(x: Column, i: Column) -> Column:
        return F.struct(
            x["place"].alias("place"),
            F.xxhash64(F.get("normal", i)).alias("hash"),
            F.regexp_count(x["line"], F.lit(WORD)).alias("n"),
        )

    measured = split.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.xxhash64("host").alias("site"),
        "key",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct(plain))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.transform("lines", entry).alias("lines"),
        _sketch(F.col("normal")).alias("sketch"),
    )
    hashes = F.sort_array(F.array_distinct(F.transform("lines", lambda x: x["hash"])))
    return measured.withColumn("document", F.xxhash64("site", hashes))


def judge_documents(
    docs: DataFrame,
    max_documents: int = 50,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_left: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Rows (id column, key, measures, base_failed, common_lines, kept), one for every row of `docs`.

    A document fails the base rules with under `min_words` words, or with over
    `max_repeated_percent` of its words in repeated windows.  Of the others, those are
    rejected that keep under `min_words` words, or under `min_left` of them, once
    lines on more than `max_documents` distinct documents of their host are gone;
    copies and near copies of a document count as one.
    `common_lines` lists those lines' places, from 0.  A null or empty text has no
    words and fails.  A null host is a host like any other.  Rows that repeat an id
    are judged one by one; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    measured = stored(_measured(docs, id_col, text_col, host_col), "measured_documents")
    common = _common_lines(measured, max_documents)
    found = (
        measured.select("row", "site", F.inline("lines"))
        .join(common, (F.col("site") == F.col("at")) & (F.col("hash") == F.col("common")))
        .groupBy(F.col("row").alias("hit"))
        .agg(F.sum("n").alias("n_common"), F.sort_array(F.collect_list("place")).alias("common_lines"))
    )
    judged = measured.drop("lines", "sketch").join(found, F.col("row") == F.col("hit"), "left")
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    left = F.col("n_words") - F.coalesce("n_common", F.lit(0))
    kept = ~base_failed & (left >= min_words) & (left >= F.col("n_words") * min_left)
    return judged.select(
        F.col("id").alias(id_col),
        "key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "common_lines",
        kept.alias("kept"),
    )


def keep_good(docs: DataFrame, judged: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that were kept, without their common lines; columns are those of `docs`."""
    good = judged.filter("kept").groupBy("key").agg(F.first("common_lines").alias("lines"))
    return drop_lines(docs, good, text_col, id_col, how="inner")
