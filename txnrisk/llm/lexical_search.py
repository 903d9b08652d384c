"""Exact ranked search for many query texts over a whole corpus, by dual-tree search.

A document's score for an item sums, over the item's distinct terms, the term's
weight (rarer is higher) times a factor that grows with the term's frequency in the
document and shrinks with the document's length.

Both sides stand in hierarchies.  A node of documents holds the largest factor of
every term below it, a node of items all terms below it, so that their product is at
least the score of any pair below the two nodes.  If that bound is lower than the
weakest score among the k best of each item below, the pair of nodes is left out
whole.  Every task searches its own documents batch by batch; the best of all tasks
are ranked together.  All sums are whole numbers below 2^53, so that doubles add them
exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.shared import share
from txnrisk.llm.tokens import split_words

# Characters of items searched for together; they are sent to every task.
BLOCK_CHARS = 200_000
# Documents searched together at most, and numbers in their table of factors.
BATCH_DOCS = 1024
BATCH_CELLS = 4_000_000
# Documents or nodes below a node of the document hierarchy.
FANOUT = 8
NO_ID = 2**63 - 1


class ItemTree:
    """A binary hierarchy over items; items with common terms lie close together."""

    def __init__(self, terms: list[np.ndarray], members: list[int]):
        self.members = np.array(members)
        self.columns = np.unique(np.concatenate([terms[i] for i in members]))
        self.children: list[ItemTree] = []
        if len(members) > 1:
            # The term nearest to splitting the items in half parts those that hold it from the others.
            columns, held = np.unique(np.concatenate([terms[i] for i in members]), return_counts=True)
            pivot = columns[np.abs(held - len(members) / 2).argmin()] if len(columns) else -1
            left = [i for i in members if pivot in terms[i]]
            right = [i for i in members if pivot not in terms[i]]
            if not left or not right:
                left, right = members[: len(members) // 2], members[len(members) // 2 :]
            self.children = [ItemTree(terms, left), ItemTree(terms, right)]


class Best:
    """The k best documents of every item so far; `weakest` is 0 while an item has fewer."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.empty(0, dtype=np.int64)] * items
        self.names = [np.empty(0, dtype=np.int64)] * items
        self.weakest = np.zeros(items)

    def add(self, item: int, scores: np.ndarray, names: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores.astype(np.int64)])
        names = np.concatenate([self.names[item], names])
        kept = np.lexsort((names, -scores))[: self.k]
        self.scores[item], self.names[item] = scores[kept], names[kept]
        if len(kept) == self.k:
            self.weakest[item] = self.scores[item][-1]


def search(tree: ItemTree, weights: np.ndarray, levels: list[np.ndarray], names: np.ndarray, best: Best) -> None:
    """Offer `best` every document that can be among the k best of an item.

    `levels` holds the documents' factors by term, then the maxima of groups of
    `FANOUT` rows of the level before.
    """
    top = len(levels) - 1
    open_pairs = [(tree, top, np.arange(len(levels[top])))]
    while open_pairs:
        node, level, rows = open_pairs.pop()
        bounds = levels[level][np.ix_(rows, node.columns)] @ weights[node.columns]
        # An equal score still counts: the smaller id wins.
        kept = (bounds > 0) & (bounds >= best.weakest[node.members].min())
        rows = rows[kept]
        if not len(rows):
            continue
        if level:
            below = (rows[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            below = below[below < len(levels[level - 1])]
            open_pairs += [(child, level - 1, below) for child in node.children or [node]]
        elif node.children:
            open_pairs += [(child, 0, rows) for child in node.children]
        else:
            best.add(node.members[0], bounds[kept], names[rows])


def term_factors(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A term's factor from its occurrences in a document and the document's relative length (100 is average)."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


def _corpus_counts(docs: DataFrame, text_col: str, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""
    shared = share(docs.sparkSession, vocabulary)
    size = len(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, counts = shared(), np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = split_words(text.as_py())
                held = [column[w] for w in column.keys() & set(words)]
                counts[held] += 1
                counts[size:] += (bool(words), len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(counts)], ["place", "n"])

    found = docs.select(F.col(f"`{text_col}`").cast("binary")).mapInArrow(scan, "place bigint, n bigint")
    counts = np.zeros(size + 2, dtype=np.int64)
    for row in found.groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] = row["n"]
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def _search_block(docs: DataFrame, texts: list[bytes], k: int, text_col: str, id_col: str) -> DataFrame:
    """Rows (item, doc_id, score): every task's k best documents for each text, by its place in the list."""
    words = [sorted(set(split_words(t))) for t in texts]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    n_docs, n_terms, holding = _corpus_counts(docs, text_col, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=float)
    terms = [np.array([vocabulary[w] for w in own], dtype=np.int64) for own in words]
    shared = share(docs.sparkSession, (vocabulary, weights, ItemTree(terms, list(range(len(terms))))))
    n_items, n_rows = len(texts), max(1, min(BATCH_DOCS, BATCH_CELLS // max(1, len(vocabulary))))

    def factors(found: list[Counter], totals: list[int], width: int) -> np.ndarray:
        lengths = np.array([10 + 90 * n * n_docs // n_terms for n in totals], dtype=np.int64)
        table = np.zeros((len(found), width))
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        columns = np.fromiter((c for f in found for c in f), dtype=np.int64, count=len(rows))
        counts = np.fromiter((c for f in found for c in f.values()), dtype=np.int64, count=len(rows))
        table[rows, columns] = term_factors(counts, lengths[rows])
        return table

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, weight, tree = shared()
        best = Best(n_items, k)
        for whole in batches:
            for start in range(0, whole.num_rows, n_rows):
                batch = whole.slice(start, n_rows)
                found, totals, names = [], [], []
                for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    own = split_words(text.as_py())
                    counts = Counter(map(column.get, own))
                    counts.pop(None, None)
                    if counts:
                        found.append(counts)
                        totals.append(len(own))
                        names.append(name)
                if not found:
                    continue
                levels = [factors(found, totals, len(column))]
                while len(levels[-1]) > FANOUT:
                    levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
                search(tree, weight, levels, np.array(names, dtype=np.int64), best)
        items = np.repeat(np.arange(n_items), [len(s) for s in best.scores])
        columns = [items, np.concatenate(best.names), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    rows = docs.select(
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(NO_ID)), F.col(f"`{text_col}`").cast("binary")
    )
    return rows.mapInArrow(scan, "item bigint, doc_id bigint, score bigint")


def search_items(
    docs: DataFrame, items: DataFrame, k: int = 10, text_col: str = "text", id_col: str = "doc_id", item_col: str = "item_id"
) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k documents with the highest scores above 0 for every item.

    Equal scores rank by ascending doc_id.  Items are searched for in blocks of about
    `BLOCK_CHARS` characters, so that what tasks hold does not grow with their number.
    Equal items count once; items that share an id but not a text each have their own
    ranks.  Null and empty texts have no terms: such items find nothing, such documents
    are not found.  Documents without an id are found with a null one, last among equals.
    """
    spark = docs.sparkSession
    queries = items.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{text_col}`").alias("text")).distinct()
    queries = queries.filter("text IS NOT NULL")
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if not own:
            continue
        hits = _search_block(docs, [r["text"].encode() for r in own], k, text_col, id_col)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], "item bigint, item_id bigint")
        # At most k rows of every task and item come here; the filter on the place is applied before they are moved.
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked = ranked.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
        )
        found = ranked if found is None else found.unionAll(ranked)
    return found if found is not None else spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
