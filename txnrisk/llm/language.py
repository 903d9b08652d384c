"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters in
order.  A text gets the language whose profile its own most frequent n-grams are
least out of place in.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.shared import share

# N-grams in a profile, and texts per language that profiles are learned from.
PROFILE = 400
LEARN_TEXTS = 5000
UNKNOWN = "und"
# Characters counted together while learning.
STEP_CHARS = 400_000
OUT_ROWS = 500
_SHIFT = np.int64(21)  # bits of a character


def letter_table() -> np.ndarray:
    """Whether each Unicode character is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)), dtype=bool)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three characters within words, as numbers; a word border is the character 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes = np.where(letters[codes], codes, 0)
    codes = np.r_[0, codes, 0]
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]  # one border between words
    pairs = codes[:-1] << _SHIFT | codes[1:]
    triples = (pairs[:-1] << _SHIFT | codes[2:])[codes[1:-1] != 0]
    return np.concatenate([codes[codes != 0], pairs, triples])


def _counted(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([ngrams(t, letters) for t in texts]), return_counts=True)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", limit: int = LEARN_TEXTS) -> DataFrame:
    """Rows (lang, ngram, place): the most frequent n-grams of every language, from about `limit` texts of each.

    Texts are picked by a hash of their content, so reruns agree.  Rows with a
    null text or language teach nothing.
    """
    rows = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")).dropna()
    # One row per language.
    share = rows.groupBy("lang").count().select(F.col("lang").alias("of"), (F.lit(limit) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.join(F.broadcast(share), F.col("lang") == F.col("of")).filter(draw < F.col("share")).select("lang", "text")

    def scan(batches):
        letters = letter_table()
        for batch in batches:
            held: dict[str, list[str]] = {}
            sizes: dict[str, int] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= STEP_CHARS:
                    yield counts(lang, held.pop(lang), letters)
                    sizes[lang] = 0
            for lang, texts in held.items():
                yield counts(lang, texts, letters)

    def counts(lang, texts, letters):
        ngram, n = _counted(texts, letters)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(ngram), pa.array(n)], ["lang", "ngram", "n"])

    totals = chosen.mapInArrow(scan, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "ngram")
    return totals.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < PROFILE).drop("n")


class Profiles:
    """The places of n-grams in all languages' profiles, for comparing texts with every language at once."""

    def __init__(self, rows):
        self.languages = sorted({r["lang"] for r in rows})
        self.known = np.unique(np.array([r["ngram"] for r in rows], dtype=np.int64))
        # An n-gram that a profile lacks is as far out of place as possible; the last column stands for all others.
        self.places = np.full((len(self.languages), len(self.known) + 1), -PROFILE * 2, dtype=np.int64)
        for r in rows:
            self.places[self.languages.index(r["lang"]), np.searchsorted(self.known, r["ngram"])] = r["place"]

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The nearest language and its closeness, 1 for equal profiles and 0 for nothing in common."""
        found, counts = _counted([text], letters) if text else (np.empty(0, np.int64), None)
        if not (found > 0).any() or not self.languages:
            return UNKNOWN, 0.0
        top = found[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        places = self.places[:, np.where(self.known[at] == top, at, len(self.known))]
        distance = np.minimum(np.abs(places - np.arange(len(top))), PROFILE).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE * len(top))


def identify(docs: DataFrame, profiles: DataFrame, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score, from 0 to 1, to every row.

    A text that is null or has no letter is "und" with score 0, and so is every text
    if no language was learned.  Other columns stay, but for the text and columns
    already named lang_pred or score.  Profiles hold `PROFILE` rows per language, so
    they fit on the driver.
    """
    shared = share(docs.sparkSession, Profiles(profiles.collect()))
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text_col}`").alias("_text"))

    def scan(batches):
        letters = letter_table()
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                found = [shared().predict(t.as_py(), letters) for t in batch.column(len(kept))]
                lang, score = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(kept)], pa.array(lang), pa.array(score)], [*kept, "lang_pred", "score"]
                )

    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(scan, schema)
