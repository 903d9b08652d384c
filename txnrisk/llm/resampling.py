"""Draws the documents that look most like a target set, by importance weights with random noise.

A document's features are its runs of words, hashed into buckets.  A bucket's gain
is the log ratio of its frequency in the target texts and in the corpus, and a
document weighs the mean gain of its features.  Gumbel noise on the weights turns
"the highest scores" into a random draw without replacement in which likelier
documents have better chances.

Ranks come from parallel sorting by regular sampling: every partition sorts its own
scores, keys at regular places of these runs give splitters, the segments between
splitters are exchanged and sorted, and counts of the segments before make local
places exact ranks.  Only segments that hold drawn documents are exchanged.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tokens import split_words
from txnrisk.session import run_dir

# Numbers per thousand: gains and scores are whole thousandths of natural logarithms.
SCALE = 1000
# Keys that all sorted runs together give as samples, besides one per run.
SAMPLES = 50_000
# Ranked rows that one task sorts.
SEGMENT_ROWS = 1_000_000
# Words whose buckets a task remembers.
REMEMBERED = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in these bits


class Buckets(dict):
    """The bucket of every feature looked up, remembered for the next time."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """Buckets of all runs of 1 to `longest` words, repeats included."""
        runs = words
        for n in range(2, longest + 1):
            runs = runs + [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, runs), dtype=np.int64, count=len(runs))


def count_buckets(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; `buckets` numbers reach the driver."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = Buckets(buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(known.of(split_words(text.as_py()), longest), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col(f"`{text_col}`").cast("binary")).mapInArrow(scan, "bucket bigint, n bigint")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of every bucket's frequency in the target and in the corpus, each count raised by one."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = ((b + 1) * (s + n) / ((a + 1) * (t + n)) for a, b in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], dtype=np.int64)


def _noise(seed: int, name: object) -> int:
    """Gumbel noise of one document, the same in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(
    docs: DataFrame, gains: np.ndarray, seed: int, longest: int = 1, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight, score), one per document."""
    fields = ["n_words", "n_features", "weight", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(len(gains))
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                found = known.of(words, longest)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((len(words), len(found), weight, weight + _noise(seed, name)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(fields)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *fields])

    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("binary"))
    return rows.mapInArrow(scan, "doc_id bigint, " + ", ".join(f"{f} bigint" for f in fields))


# Highest score first, then the smaller id, then the row's place in its stored file.
KEY = ("_down", "_id", "_place")


def _segment_of(splitters: np.ndarray) -> Column:
    """How many splitters lie at or before each row's key."""

    @F.pandas_udf("bigint")
    def segment(down: pd.Series, name: pd.Series, place: pd.Series) -> pd.Series:
        both = np.concatenate([splitters, np.stack([down, name, place], axis=1)])
        order = np.lexsort(both.T[::-1])  # stable: a splitter comes before a key equal to it
        passed = np.empty(len(both), dtype=np.int64)
        passed[order] = np.cumsum(order < len(splitters))
        return pd.Series(passed[len(splitters) :])

    return segment(*KEY)


def _regular_splitters(keyed: DataFrame, total: int) -> np.ndarray:
    """Keys that cut all rows into segments of similar size, from regular places of each partition's sorted keys."""
    stride = max(1, total // SAMPLES)
    runs = keyed.select(*KEY).sortWithinPartitions(*KEY).withColumn("_at", F.monotonically_increasing_id())
    regular = runs.filter(F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) % stride == stride // 2)
    samples = np.array([tuple(r) for r in regular.select(*KEY).collect()], dtype=np.int64).reshape(-1, len(KEY))
    samples = samples[np.lexsort(samples.T[::-1])]
    tasks = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SEGMENT_ROWS)
    return samples[:: max(1, len(samples) // (4 * tasks))]


def rank_highest(scored: DataFrame, drawn: int, total: int) -> DataFrame:
    """Add rank, from 1, to the `drawn` highest scores of `total` rows; the other rows get null.

    `scored` reads a stored table with columns doc_id and score, and _place, a row's
    number in its file, which tells equal rows apart.  Equal scores rank by ascending
    doc_id, null last.
    """
    last = F.lit(2**63 - 1)
    keyed = scored.withColumns({"_down": -F.col("score"), "_id": F.coalesce("doc_id", last)})
    dealt = keyed.withColumn("_segment", _segment_of(_regular_splitters(keyed, total)))
    # A few segments for every task.
    sizes = {r["_segment"]: r["count"] for r in dealt.groupBy("_segment").count().collect()}
    starts, passed = [], 0
    for segment in sorted(sizes):
        if passed >= drawn:
            break
        starts.append((segment, passed))
        passed += sizes[segment]
    before = F.broadcast(scored.sparkSession.createDataFrame(starts, "_segment bigint, _before bigint"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_segment").orderBy(*KEY))
    ranked = dealt.join(before, "_segment").withColumn("rank", F.when(place <= drawn, place))
    others = dealt.join(before, "_segment", "left_anti").withColumn("rank", F.lit(None).cast("bigint"))
    names = [*scored.columns, "rank"]
    return ranked.select(*names).unionAll(others.select(*names))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    seed: int,
    buckets: int = 10_000,
    longest: int = 1,
    least_words: int = 20,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank), one per document; rank is null for documents not drawn.

    Of the documents with `least_words` words or more, `percent` % are drawn, those with
    the highest scores first.  Both tables keep their texts in `text_col`.  Null and
    empty texts have no features and weight 0.  Ids are whole numbers; rows that repeat
    one are documents of their own with the same noise, and rows without one share their
    noise too and rank last among equals.  Only the columns named are read.
    """
    gains = bucket_gains(
        count_buckets(docs, text_col, buckets, longest), count_buckets(target, text_col, buckets, longest)
    )
    path = run_dir(docs.sparkSession, "resampling")
    score_documents(docs, gains, seed, longest, text_col, id_col).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path).withColumn("_place", F.col("_metadata.row_index"))
    long_enough = F.col("n_words") >= least_words
    total = scored.filter(long_enough).count()
    ranked = rank_highest(scored.filter(long_enough), percent * total // 100, total)
    short = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
