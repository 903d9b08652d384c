"""Prepare a text corpus for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import byte_pair, jobs, line_dedup, mixing, quality, simhash
from txnrisk.session import run_dir
from txnrisk.sources.tables import table_path

# All stages' results stay until the end, and texts take much less room this way than with the default codec.
COMPRESSION = "zstd"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject repetitive, short and depleted documents, and remove lines that a source puts on many documents."""
    return quality.keep_good(docs, quality.judge_documents(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line, and documents that consist of such lines."""
    return line_dedup.drop_repeats(docs, line_dedup.repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest id.

    Rows are told apart whatever their ids, so ones without an id or with a repeated one
    are judged like any other; a row with an id goes before one without.
    """
    path = run_dir(spark, "near_duplicates")
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    # Written once, so that every reader sees the same numbers.
    docs.select(F.monotonically_increasing_id().alias("row"), whole).write.parquet(path, compression=COMPRESSION)
    rows = spark.read.parquet(path)
    texts = rows.select("row", "doc.text")
    groups = simhash.near_duplicates(texts, id_col="row", width=4, radius=4).select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    left = rows.join(first.select("row"), "row", "left_semi")
    return left.select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights; a document taken twice is there twice."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; its token ids replace its text."""
    encoded = byte_pair.encode(docs, jobs.load_encoder(spark))
    return encoded.drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; every stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    out = run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{out}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path, compression=COMPRESSION)
        docs = spark.read.parquet(path)
    return docs
