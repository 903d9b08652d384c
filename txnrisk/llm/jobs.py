"""Corpus jobs over whole tables: each takes (spark, folder of input tables) and returns its result.

`documents` holds doc_id, text, lang, source; `pages` page_id, url, html;
`embeddings` vec_id, embedding, label; `benchmark` item_id, text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    byte_pair,
    embedding_dedup,
    html_text,
    language,
    lexical_search,
    line_dedup,
    mixing,
    passages,
    personal_data,
    quality,
    resampling,
    simhash,
    text_model,
)
from txnrisk.sources.tables import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 4-word shingles linked at 4 or fewer differing bits."""
    return simhash.near_duplicates(_documents(spark, data_dir), width=4, radius=4)


def _part(parts: int):
    """A document's part of a fixed split by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the others are held out."""
    docs = _documents(spark, data_dir)
    profiles = language.learn_profiles(docs.filter(_part(3) != 1))
    return language.identify(docs.select("doc_id", (_part(3) == 1).alias("held_out"), "text"), profiles)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them; the others are held out."""
    scored = text_model.score_texts(_documents(spark, data_dir), _part(10) != 0)
    held_out = (~F.col("learned")).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the repetition rules and keeps enough own lines."""
    judged = quality.judge_documents(_documents(spark, data_dir))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.coalesce("common_lines", F.array().cast("array<int>")).alias("common_lines"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line of any document."""
    return line_dedup.repeated_lines(_documents(spark, data_dir)).drop("key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 3, 1, 2 and 150 % of all words."""
    mix = mixing.mix_sources(_documents(spark, data_dir), weights=(3.0, 1.0, 2.0), budget=1.5, repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "virtual_finish")


def load_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> byte_pair.Encoder:
    """The multilingual byte-level vocabulary of `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    return byte_pair.Encoder(byte_pair.read_ranks(spark, path))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    encoder = load_encoder(spark, tokenizer_dir)
    tokens = byte_pair.encode(_documents(spark, data_dir).select("doc_id", "text"), encoder).drop("text")
    digested = tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = byte_pair.decode(digested, encoder)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses when all passages of 35 or more repeated words go, and a digest of the rest."""
    cleaned = passages.remove_repeats(_documents(spark, data_dir), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings: cosine of 0.98 or more within a label."""
    return embedding_dedup.near_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")), cosine=0.98)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the kinds that a checksum or form proves."""
    proven = (personal_data.EMAIL, personal_data.IP_ADDRESS, personal_data.PAYMENT_CARD, personal_data.PHONE)
    found = personal_data.find_personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    spans = F.col("personal_data")

    def of(*kinds: personal_data.Kind):
        return F.filter(spans, lambda s: s["kind"].isin(*(k.name for k in kinds)))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("bigint").alias(f"n_{k.name}") for k in proven),
        F.sha2(personal_data.span_list(of(*proven)), 256).alias("base_sha256"),
        personal_data.span_list(spans).alias("spans"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's, in rank order."""
    target = spark.read.parquet(table_path(data_dir, "benchmark"))
    return resampling.resample(_documents(spark, data_dir), target, percent=10, seed=2024)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return lexical_search.search_items(_documents(spark, data_dir), items, k=10)
