"""Score texts with context-mixing models of their bits.

The running text is a sequence of tokens, and every frequent word has a code of bits.
For every bit, several predictors look up what followed the same context in the
training texts: the word before, the two words before, and the one before the last.
Contexts are hashed into tables that grow with the training texts up to a stated size.
The predictions move the log odds by which the bit follows from word frequencies
alone; their weights are learned online, one for every order of magnitude of a
context's count, and a table refines the sum by how often such sums came true.

All other words share one code, and a second model of the same kind spells them, byte
by byte, from the last bytes of the word.  It learns each word as a new one, from all
others, and a word that the training texts hold shares in their tokens besides.  Such
a word's probability does not depend on its neighbours, so every distinct one is
scored once and meets its texts in a join.  All bits' probabilities multiply to that
of the text.
"""

from __future__ import annotations

from collections import Counter
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shared import share
from txnrisk.llm.slots import count_slots
from txnrisk.session import run_dir, shared_dir

# The token that ends a text; words hold no white space.
END = b"\n"
ORDERS = 5
SLOTS = 1 << 20
PRIOR = 0.4
RATE = 0.2
LEARN_WORDS = 1024
# Cells of the refining table from the lowest to the highest log odds.
CELLS, REACH = 33, 10.0
REFINE_PRIOR = 50.0
# Predictors of the running text, and their slots: one for so many training tokens, and at most
# so many in each (eight bytes while counted in a task, one byte when sent).
TEXT_CONTEXTS = 3
TOKENS_PER_SLOT = 16
MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 22
# Counts that a slot can hold, a zeros' and a ones' in one byte, and orders of magnitude that have their own weights.
LEVELS = np.array([0, 1, 2, 3, 4, 5, 6, 8, 11, 16, 24, 40, 72, 150, 400, 2000], dtype=np.float32)
MAGNITUDES = 8
STEP_TOKENS = 1 << 14
# Words that one task counts before it passes them on, and words coded in one step.
COUNT_WORDS = 200_000
STEP_WORDS = 8192
OUT_ROWS = 500
# A word counts as frequent from one in so many tokens on, so there are at most as many.
FREQUENT = 500_000


def contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots (bits, orders), values and word numbers of all bits of the given words."""
    coded = [w if w == END else w + b" " for w in words]
    lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
    data = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.int64)
    of = np.repeat(np.arange(len(coded)), lengths)
    start = np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.arange(len(data))
    known = np.zeros(len(data), dtype=np.uint64)
    hashes = [known]
    for back in range(1, ORDERS):
        byte = np.where(at - back >= start, data[at - back], 0).astype(np.uint64)
        known = (known << np.uint64(8)) | byte
        hashes.append(known * np.uint64(0x9E3779B97F4A7C15) + np.uint64(back))
    node = (data[:, None] | 256) >> np.arange(8, 0, -1)
    bits = (data[:, None] >> np.arange(7, -1, -1)) & 1
    slots = np.empty((len(data), 8, ORDERS), dtype=np.int64)
    for order, context in enumerate(hashes):
        mixed = (context[:, None] + node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xFF51AFD7ED558CCD)
        slots[:, :, order] = (mixed >> np.uint64(44)).astype(np.int64) + order * SLOTS
    return slots.reshape(-1, ORDERS), bits.ravel(), np.repeat(of, 8)


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


class Mixer:
    """Weights and refining table over the predictions of all contexts."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds  # log odds of a 1 in every context slot, 0 where nothing is known
        self.weights = np.full((ORDERS + 1, ORDERS), 0.3, dtype=np.float32)
        self.refined = np.zeros((ORDERS + 1, CELLS, 2))

    def _mix(self, inputs: np.ndarray):
        gate = np.count_nonzero(inputs, axis=1)
        odds = np.clip(np.einsum("ij,ij->i", inputs, self.weights[gate]), -REACH, REACH)
        return gate, odds, np.rint((odds + REACH) * ((CELLS - 1) / (2 * REACH))).astype(np.int64)

    def learn(self, words: list[bytes], counts: np.ndarray) -> None:
        """One online step over words that `counts`, (slots, 2), holds once each."""
        slots, bits, _ = contexts(words)
        seen = counts[slots].astype(np.float32)
        # Leave out the word that is being predicted.
        inputs = np.log((seen[:, :, 1] - bits[:, None] + PRIOR) / (seen[:, :, 0] - (1 - bits)[:, None] + PRIOR))
        gate, odds, cell = self._mix(inputs)
        error = bits - _sigmoid(odds)
        mass = np.bincount(gate, minlength=ORDERS + 1) + 1e-9
        for order in range(ORDERS):
            self.weights[:, order] += RATE * np.bincount(gate, error * inputs[:, order], ORDERS + 1) / mass
        self.refined += np.bincount((gate * CELLS + cell) * 2 + bits, minlength=self.refined.size).reshape(self.refined.shape)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of every word as a new one."""
        slots, bits, of = contexts(words)
        gate, odds, cell = self._mix(self.odds[slots])
        one = _sigmoid(odds)
        zeros, ones = self.refined[gate, cell].T
        one = (one + (ones + REFINE_PRIOR * one) / (zeros + ones + REFINE_PRIOR)) / 2
        return np.bincount(of, np.log10(np.where(bits == 1, one, 1 - one)), len(words))


def _tokens(text: pa.Scalar) -> list[bytes]:
    return [*(text.as_py().lower().split() if text.is_valid else ()), END]


def _count_words(docs: DataFrame, text: Column, learned: Column) -> DataFrame:
    """Rows (word, n) for every word of all texts and the end token, n counting training texts only."""

    def scan(batches):
        trained, other = Counter(), set()
        for batch in batches:
            for text, learned in zip(batch.column(0), batch.column(1).to_pylist()):
                words = text.as_py().lower().split() if text.is_valid else []
                if learned:
                    trained.update(words)
                    trained[END] += 1
                else:
                    other.update(words)
                    other.add(END)
                if len(trained) + len(other) >= COUNT_WORDS:
                    yield counted(trained, other)
                    trained, other = Counter(), set()
        if trained or other:
            yield counted(trained, other)

    def counted(trained, other):
        rest = list(other.difference(trained))
        counts = np.concatenate([np.fromiter(trained.values(), np.int64, len(trained)), np.zeros(len(rest), np.int64)])
        return pa.RecordBatch.from_arrays([pa.array([*trained, *rest], pa.binary()), pa.array(counts)], ["word", "n"])

    rows = docs.select(text.cast("binary").alias("text"), learned.alias("learned"))
    return rows.mapInArrow(scan, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(batches):
    """The words of Arrow batches in steps that fit in memory, with the rows they are from."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP_WORDS):
            step = batch.slice(start, STEP_WORDS)
            yield step.column(0).to_pylist(), step


def _learn_counts(vocabulary: DataFrame) -> np.ndarray:
    """How many words had a 0 and a 1 after every context slot."""

    def places(batches):
        for words, _ in _steps(batches):
            slots, bits, _ = contexts(words)
            yield (slots * 2 + bits[:, None]).ravel()

    return count_slots(vocabulary, ORDERS * SLOTS, places)


def _sum_values(rows: DataFrame, scan, size: int) -> np.ndarray:
    """The sum of the vectors of `size` numbers that `scan` gives for every task; a few hundred numbers, however many tasks."""

    def places(batches):
        values = scan(batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    total = np.zeros(size)
    for at, value in rows.mapInArrow(places, "at bigint, value double").groupBy("at").agg(F.sum("value")).collect():
        total[at] = value
    return total


def train(vocabulary: DataFrame) -> Mixer:
    """Learn a model from distinct words: context counts, then weights online in every task, averaged by words."""
    counts = _learn_counts(vocabulary)
    mixer = Mixer(np.log((counts[:, 1] + PRIOR) / (counts[:, 0] + PRIOR)).astype(np.float32))
    shared = vocabulary.sparkSession.sparkContext.broadcast(counts)

    def scan(batches):
        local, learned = Mixer(None), 0
        for words, _ in _steps(batches):
            for start in range(0, len(words), LEARN_WORDS):
                local.learn(words[start : start + LEARN_WORDS], shared.value)
            learned += len(words)
        return np.concatenate([local.weights.ravel() * float(learned), local.refined.ravel(), [learned]])

    values = _sum_values(vocabulary, scan, mixer.weights.size + mixer.refined.size + 1)
    if values[-1]:
        mixer.weights = (values[: mixer.weights.size] / values[-1]).reshape(mixer.weights.shape).astype(np.float32)
        mixer.refined = values[mixer.weights.size : -1].reshape(mixer.refined.shape)
    return mixer


def _spread(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class TextMixer:
    """Predicts the bits of a running text of frequent words; token 0 stands for all other words."""

    def __init__(self, counts: np.ndarray, slots: int):
        self.slots = slots
        self._set_codes(counts.astype(float))
        self.states: np.ndarray | None = None  # of every slot, two levels in one byte
        self.weights = np.full((TEXT_CONTEXTS, MAGNITUDES), 0.3, dtype=np.float32)
        self.refined = np.zeros((MAGNITUDES, CELLS, 2))

    def _set_codes(self, counts: np.ndarray) -> None:
        """Codes from running sums of the counts, without the bits that follow from those before them."""
        total = counts.sum()
        lengths = np.ceil(np.log2(total / counts)).astype(np.int64) + 1
        codes = np.floor((np.cumsum(counts) - counts / 2) / total * 2.0**lengths).astype(np.int64)
        of = np.repeat(np.arange(len(counts)), lengths)
        depth = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = lengths[of] - depth
        bits = (codes[of] >> (left - 1)) & 1
        _, nodes = np.unique((1 << depth) | (codes[of] >> left), return_inverse=True)
        mass = np.bincount(nodes * 2 + bits, counts[of], 2 * (nodes.max() + 1)).reshape(-1, 2)
        is_open = (mass > 0).all(axis=1)
        kept = is_open[nodes]
        self.nodes, self.bits = (np.cumsum(is_open) - 1)[nodes[kept]].astype(np.int32), bits[kept].astype(np.int8)
        self.lengths = np.bincount(of[kept], minlength=len(counts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.share = (mass[is_open, 1] / mass[is_open].sum(axis=1)).astype(np.float32)
        self.node_hashes = _spread(np.arange(len(self.share)) + 1)

    def contexts(self, texts: list[list[int]]):
        """Yield slots (contexts, bits), nodes, bits and text numbers for the running texts, some tokens at a time."""
        edge = [len(self.lengths)] * 2  # stands before every text
        stream = np.array([token for text in texts for token in (*edge, *text)], dtype=np.int64)
        of = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in texts])
        places = np.flatnonzero(stream != edge[0])
        for start in range(0, len(places), STEP_TOKENS):
            at = places[start : start + STEP_TOKENS]
            token, last, before = stream[at], stream[at - 1], stream[at - 2]
            lengths = self.lengths[token]
            coded = np.arange(lengths.sum()) + np.repeat(self.starts[token] - np.cumsum(lengths) + lengths, lengths)
            nodes = self.nodes[coded]
            known = _spread(np.stack([3 * last + 1, 3 * before + 2, 3 * (last * len(self.lengths) + before)]))
            slots = np.repeat(known, lengths, axis=1) ^ self.node_hashes[nodes]
            slots = (slots & np.uint64(self.slots - 1)).astype(np.int64) + np.arange(TEXT_CONTEXTS)[:, None] * self.slots
            yield slots, nodes, self.bits[coded], np.repeat(of[at], lengths)

    def set_counts(self, counts: np.ndarray) -> None:
        # Large counts are scaled down together, so that they keep their ratio.
        scaled = counts / np.maximum(counts.max(axis=1, keepdims=True) / LEVELS[-1], 1)
        level = np.searchsorted((LEVELS[1:] + LEVELS[:-1]) / 2, scaled, side="right").astype(np.uint8)
        self.states = level[:, 0] << 4 | level[:, 1]

    def _mix(self, slots, nodes, left_out=None):
        share = self.share[nodes]
        state = self.states[slots]
        zeros, ones = LEVELS[state >> 4], LEVELS[state & 15]
        if left_out is not None:  # the bit that is being predicted
            zeros, ones = np.maximum(zeros - (1 - left_out), 0), np.maximum(ones - left_out, 0)
        magnitude = np.minimum(np.log2(zeros + ones + 1), MAGNITUDES - 1).astype(np.int64)
        plain = np.log(share / (1 - share))
        inputs = np.log((ones + 2 * share) / (zeros + 2 * (1 - share))) - plain
        odds = plain + sum(w[m] * x for w, m, x in zip(self.weights, magnitude, inputs))
        odds = np.clip(odds, -REACH, REACH)
        return magnitude, inputs, odds, np.rint((odds + REACH) * ((CELLS - 1) / (2 * REACH))).astype(np.int64)

    def learn(self, texts: list[list[int]]) -> None:
        """Online steps over training texts."""
        for slots, nodes, bits, _ in self.contexts(texts):
            magnitude, inputs, odds, cell = self._mix(slots, nodes, bits)
            error = bits - _sigmoid(odds)
            for w, m, x in zip(self.weights, magnitude, inputs):
                w += RATE * np.bincount(m, error * x, MAGNITUDES) / (np.bincount(m, x * x, MAGNITUDES) / 4 + 50)
            hits = (magnitude[0] * CELLS + cell) * 2 + bits
            self.refined += np.bincount(hits, minlength=self.refined.size).reshape(self.refined.shape)

    def log10(self, texts: list[list[int]]) -> np.ndarray:
        """The log10 probability of every text's tokens."""
        total = np.zeros(len(texts))
        for slots, nodes, bits, of in self.contexts(texts):
            magnitude, _, odds, cell = self._mix(slots, nodes)
            one = _sigmoid(odds)
            zeros, ones = self.refined[magnitude[0], cell].T
            one = (one + (ones + REFINE_PRIOR * one) / (zeros + ones + REFINE_PRIOR)) / 2
            total += np.bincount(of, np.log10(np.where(bits == 1, one, 1 - one)), len(texts))
        return total


def train_on_texts(texts: DataFrame, place: dict[bytes, int], counts: np.ndarray) -> TextMixer:
    """Learn a model of the running text from a column of texts; `counts` are those of the tokens."""
    spark = texts.sparkSession
    slots = min(max(1 << (int(counts.sum()) // TOKENS_PER_SLOT).bit_length(), MIN_SLOTS), MAX_SLOTS)
    mixer = TextMixer(counts, slots)
    coder, words = share(spark, mixer), spark.sparkContext.broadcast(place)

    def tokens(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, OUT_ROWS):
                part = batch.column(0).slice(start, OUT_ROWS)
                yield [[words.value.get(w, 0) for w in _tokens(text)] for text in part]

    def places(batches):
        for found in tokens(batches):
            for at, _, bits, _ in coder().contexts(found):
                yield (at * 2 + bits).ravel()

    mixer.set_counts(count_slots(texts, TEXT_CONTEXTS * slots, places))
    start = share(spark, mixer)

    def scan(batches):
        local, learned = copy(start()), 0
        local.weights, local.refined = local.weights.copy(), local.refined.copy()
        for found in tokens(batches):
            local.learn(found)
            learned += sum(map(len, found))
        return np.concatenate([local.weights.ravel() * float(learned), local.refined.ravel(), [learned]])

    values = _sum_values(texts, scan, mixer.weights.size + mixer.refined.size + 1)
    if values[-1]:
        mixer.weights = (values[: mixer.weights.size] / values[-1]).reshape(mixer.weights.shape).astype(np.float32)
        mixer.refined = values[mixer.weights.size : -1].reshape(mixer.refined.shape)
    return mixer


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id column, learned, n_tokens, n_known, train_tokens, base_score, score), one for every row of `docs`.

    The model learns from the rows where `learned` is true.  Tokens are the words,
    split at ASCII white space and lower-cased from A to Z, and one end.  `score` is
    the log10 probability that the model gives to them; `base_score` the one by
    smoothed word frequencies alone.  The order of the words counts for `score`.  Null and empty texts are an end only.  Rows
    that repeat an id are scored one by one; an empty table gives an empty result,
    and without training texts every token is unknown.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    out = run_dir(spark, "text_model")
    text = F.col(f"`{text_col}`")
    _count_words(docs, text, F.coalesce(learned, F.lit(False))).write.parquet(f"{out}/words")
    words = spark.read.parquet(f"{out}/words")
    size = words.filter("n > 0").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    tokens, distinct = size[0] or 0, size[1]
    # Words seen once are left to the spelling model: they were new when they came.
    is_frequent = (F.col("n") > 1) & (F.col("n") * FREQUENT >= tokens)
    frequent = sorted((bytes(r["word"]), r["n"]) for r in words.filter(is_frequent).collect())
    place = {word: i for i, (word, _) in enumerate(frequent, 1)}
    counts = np.array([0, *(n for _, n in frequent)], dtype=np.int64)
    other = tokens - int(counts.sum())
    counts[0] = max(other, 1)
    base_of = np.log10((np.array([0, *counts[1:]]) + 0.1) / (tokens + 0.1 * (distinct + 1)))
    base_of[0] = 0.0
    # How often the next of the other words is a new one.
    new = (size[2] + 1) / (other + 2)
    mixer = share(spark, train(words.filter("n > 0").select("word")))
    learned_texts = docs.filter(learned).select(text.cast("binary").alias("text"))
    text_mixer = share(spark, train_on_texts(learned_texts, place, counts))

    def rate(batches):
        for step_words, step in _steps(batches):
            seen = step.column(1).to_numpy() / max(other, 1)
            score = np.log10((1 - new) * seen + new * 10.0 ** mixer().log10(step_words))
            yield pa.RecordBatch.from_arrays([*step.columns, pa.array(score)], ["word", "n", "score"])

    base = F.log10((F.col("n") + 0.1) / (tokens + 0.1 * (distinct + 1)))
    rated = words.filter(~is_frequent).mapInArrow(rate, "word binary, n bigint, score double").withColumn("base", base)
    rated.write.parquet(f"{out}/rated")
    rated = spark.read.parquet(f"{out}/rated")
    shared = spark.sparkContext.broadcast((place, base_of))

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
        text.cast("binary").alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()

    def read(batches):
        place, base_of = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                n, known, base, texts, rest = [], [], [], [], []
                for text in batch.column(3):
                    found = _tokens(text)
                    at = [place.get(w, 0) for w in found]
                    rest.append([w for w, i in zip(found, at) if not i])
                    n.append(len(found))
                    known.append(len(found) - len(rest[-1]))
                    base.append(base_of[at].sum())
                    texts.append(at)
                score = text_mixer().log10(texts)
                columns = [pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base), pa.array(score)]
                columns.append(pa.array(rest, pa.list_(pa.binary())))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *columns], ["row", "id", "learned", "n_tokens", "known", "base", "score", "rest"]
                )

    schema = f"row bigint, id {kind}, learned boolean, n_tokens bigint, known bigint, base double, score double, rest array<binary>"
    read_rows = rows.mapInArrow(read, schema)
    rare = (
        read_rows.select(F.col("row").alias("of"), F.explode("rest").alias("word"))
        .join(rated, "word")
        .groupBy("of")
        .agg(
            F.sum((F.col("n") > 0).cast("bigint")).alias("more_known"),
            F.sum("base").alias("more_base"),
            F.sum("score").alias("more_score"),
        )
    )
    zero = F.lit(0)
    return read_rows.drop("rest").join(rare, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        "learned",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
    )
