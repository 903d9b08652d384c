"""Remove long passages that occur more than once, by windows grouped around anchors.

A window of W consecutive words is repeated if its words also start elsewhere.
Listing every window would move more than the texts themselves, so windows are
compacted into paths: every window is anchored at its k-mer of smallest hash, and
the neighbouring windows with the same anchor form one path with one content hash.
Equal windows have equal anchors.  An anchor that occurs once has no repeated
window.  An anchor that always has the same path around it does not branch: the
whole path is repeated.  Only around branching anchors are single windows hashed
and counted, from the texts at the paths' coordinates.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.lines import row_key
from txnrisk.session import shared_dir, stored

WINDOW = 35
SEED = 7
# Documents handled together by one step of a task.
OUT_ROWS = 200
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of sums, so that small hashes are an even sample."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(SEED)), dtype=np.uint64, count=len(words))


class Hashes:
    """Hashes of ranges of a sequence of 64-bit codes, from running sums of codes times powers of a base."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        powers = np.full(n + 1, _BASE)
        inverse = np.full(n + 1, _BASE_INVERSE)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.add.accumulate(codes * np.multiply.accumulate(powers)[:n], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        lengths = (end - start).astype(np.uint64)
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start] + lengths)


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """For every run of `width` keys, the place of its smallest key, the leftmost of equal ones."""
    at, reach = np.arange(len(keys)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(keys[right] < keys[left], right, left)
        reach += step
    return at


def paths(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Paths of a text's windows: first and last window start, anchor hash and content hash."""
    if len(words) < window:
        return (np.empty(0, np.int32),) * 2 + (np.empty(0, np.uint64),) * 2
    size = window // 2 + 1
    hashes = Hashes(_codes(words))
    places = np.arange(len(words) - size + 1)
    keys = hashes.ranges(places, places + size)
    anchor = _smallest(keys, window - size + 1)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], len(anchor)] - 1
    # The anchor's place in the path belongs to its content: equal words around it must line up.
    content = hashes.ranges(first, last + window) ^ _mix((anchor[first] - first).astype(np.uint64) + np.uint64(1))
    return first.astype(np.int32), last.astype(np.int32), keys[anchor[first]], content


def _text_paths(texts: DataFrame, window: int) -> DataFrame:
    """Rows (key, first, last, anchor, content) for every path of every text."""

    def scan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                found = [paths(t.as_py().split() if t.is_valid else [], window) for t in batch.column(1)]
                key = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
                first, last, anchor, content = (np.concatenate(c) for c in zip(*found))
                columns = [key, first, last, anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["key", "first", "last", "anchor", "content"]
                )

    return texts.mapInArrow(scan, "key bigint, first int, last int, anchor bigint, content bigint")


def _text_windows(texts: DataFrame, window: int) -> DataFrame:
    """Rows (key, at, one, two) for every window that starts in the given spans: its start and two hashes."""

    def scan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                keys, places, ones, twos = [], [], [], []
                for key, text, spans in zip(*(batch.column(i) for i in range(3))):
                    words = text.as_py().split()
                    at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans.as_py()])
                    hashes = Hashes(_codes(words))
                    middle = at + window // 2
                    keys.append(np.full(len(at), key.as_py()))
                    places.append(at)
                    ones.append(hashes.ranges(at, at + window))
                    twos.append(hashes.ranges(at, middle) ^ _mix(hashes.ranges(middle, at + window)))
                columns = [np.concatenate(c) for c in (keys, places, ones, twos)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], pa.int64()),
                        pa.array(columns[1].astype(np.int32)),
                        *(pa.array(c.view(np.int64)) for c in columns[2:]),
                    ],
                    ["key", "at", "one", "two"],
                )

    return texts.mapInArrow(scan, "key bigint, at int, one bigint, two bigint")


def repeated_spans(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (key, spans): for every document with repeated windows, the ranges (first, last) of their starts."""
    shared_dir(docs.sparkSession)
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    found = _text_paths(texts, window)
    anchors = (
        found.groupBy(F.col("anchor").alias("node"))
        .agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("single"))
        .filter("n > 1")
    )
    met = found.join(anchors, F.col("anchor") == F.col("node")).select("key", "first", "last", "single")
    met = stored(met, "repeated_anchors")
    branching = met.filter("NOT single").groupBy(F.col("key").alias("at_key"))
    branching = branching.agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    unique_texts = texts.filter("text IS NOT NULL").join(branching, F.col("key") == F.col("at_key")).select("key", "text", "spans")
    windows = stored(_text_windows(unique_texts, window), "windows")
    twice = windows.groupBy(F.col("one").alias("a"), F.col("two").alias("b")).count().filter("count > 1")
    again = windows.join(twice, (F.col("one") == F.col("a")) & (F.col("two") == F.col("b"))).select(
        "key", F.col("at").alias("first"), F.col("at").alias("last")
    )
    return (
        met.filter("single")
        .select("key", "first", "last")
        .union(again)
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id column, n_words, n_removed, text), one for every row of `docs`.

    Every word that a repeated window covers is removed, in all places where it
    occurs; `text` holds the other words joined by one space.  Words are split at
    ASCII white space and compared as they are.  Null, empty and short texts have no
    windows.  Rows that repeat an id are documents of their own, so equal rows
    repeat each other.  An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    spans = repeated_spans(docs, window, id_col, text_col).withColumnRenamed("key", "at_key")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{text_col}`").cast("binary").alias("text"),
        row_key(id_col, text_col).alias("key"),
    )
    joined = rows.join(spans, F.col("key") == F.col("at_key"), "left").select("id", "text", "spans")

    def keep(text, spans):
        words = text.split() if text else []
        if not spans:
            return len(words), 0, b" ".join(words)
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, [s["first"] for s in spans], 1)
        np.add.at(steps, [s["last"] + window for s in spans], -1)
        left = [w for w, covered in zip(words, np.cumsum(steps).tolist()) if not covered]
        return len(words), len(words) - len(left), b" ".join(left)

    def scan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                n, removed, text = zip(*(keep(t.as_py(), s.as_py()) for t, s in zip(batch.column(1), batch.column(2))))
                columns = [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.binary()).cast("string")]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_removed", "text"])

    cleaned = joined.mapInArrow(scan, f"id {kind}, n_words bigint, n_removed bigint, text string")
    return cleaned.withColumnRenamed("id", id_col)
