"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

Merging pairs by rank gives one encoding for every byte string, and a sequence of
tokens is that encoding exactly if every two neighbours are.  So a prefix of a
piece is encoded by the one vocabulary entry that ends it and fits the encoding
before that entry.  A transducer finds it byte by byte: its state is the set of
entries that may be under way, determinised when a text first leads there, and
a state knows the entries that end in it.  Tokens that all entries under way
agree on are emitted, so the lookahead is bounded by the longest entries.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.shared import share

# The characters with Unicode's White_Space property, as the body of a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Kept answers about token pairs and kept pieces; a full store is emptied and fills again, which costs time, not results.
MAX_PAIRS = 300_000
MAX_PIECES = 200_000
# Bytes after which a long piece's settled tokens are emitted.
EMIT_BYTES = 256
# Rows that leave a task together, and tokens decoded at a time.
OUT_ROWS = 500
DECODE_TOKENS = 4096
NO_RANK = 1 << 60


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 byte string and its rank on every line."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().decode().splitlines()
    else:  # a store that only Spark reads; a vocabulary is small enough for the driver
        lines = [r.value for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _class_body(kind: str, codes: range) -> str:
    """The characters of a general category, L or N, as the body of a character class."""
    runs = (list(run) for of, run in groupby(codes, lambda c: unicodedata.category(chr(c))[0] == kind) if of)
    return "".join(f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs)


def split_pattern(codes: range) -> str:
    """The pattern of pieces that are encoded separately: contractions, words, numbers, symbols and white space."""
    letter, number = _class_body("L", codes), _class_body("N", codes)
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


class State:
    """A state of the transducer: entries under way as trie nodes, (length, token) of those ending here, known moves."""

    __slots__ = ("nodes", "ends", "moves")

    def __init__(self, nodes, ends):
        self.nodes, self.ends, self.moves = nodes, ends, {}


class Pieces(dict):
    """The tokens of every piece seen, as packed 32-bit numbers; encodes a piece when it is first asked for."""

    def __init__(self, encode_piece):
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.clear()
        packed = self[piece] = np.array(self.encode_piece(piece.encode()), dtype="<i4").tobytes()
        return packed


class Encoder:
    """Encodes texts by the ranks of a vocabulary that holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Matching is far faster with classes of 16-bit characters, which nearly every text keeps to.
        self.patterns = split_pattern(range(0x10000)), split_pattern(range(0x110000))
        # The two parts that the last merge of every entry joins.  Entries that merging never produces have
        # none; they are only used for whole pieces.
        self.halves = {}
        for token in ranks:
            parts = self.merge(token, until=2)
            if len(token) > 1 and len(parts) == 2 and self.merge(token) == [token]:
                self.halves[token] = tuple(parts)
        self._prepare()

    def __getstate__(self):
        return {"ranks": self.ranks, "patterns": self.patterns, "halves": self.halves}

    def __setstate__(self, kept):
        self.__dict__.update(kept)
        self._prepare()

    def _prepare(self):
        self.split, self.split_any = map(re.compile, self.patterns)
        self.wide = re.compile("[\U00010000-\U0010ffff]")
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        self.depth = [0]
        for piece, rank in self.ranks.items():
            if len(piece) > 1 and piece not in self.halves:
                continue
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][byte]
            self.token[node] = rank
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self.pieces = Pieces(self.encode_piece)
        self.fits: dict[tuple[int, int], bool] = {}
        self.start = State((), ())
        self.states: dict[tuple[int, ...], State] = {(): self.start}

    def merge(self, piece: bytes, until: int = 1) -> list[bytes]:
        """Encode a short byte string by its definition: join the pair of lowest rank, leftmost first.

        Stops when `until` parts are left or no pair is in the vocabulary.
        """
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, last: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at a token's end (or start) while it is merged, each with the rank that replaces it."""
        known = self.edges.get((token, last))
        if known is None:
            part, until, known = self.bytes_of[token], NO_RANK, []
            while True:
                known.append((part, until))
                if part not in self.halves:
                    break
                until, part = self.ranks[part], self.halves[part][last]
            self.edges[token, last] = known
        return known

    def _fit(self, a: int, b: int) -> bool:
        """Whether b may follow a: no merge joins them while both are built.

        Two parts that meet at the border are joined if their pair ranks before
        whatever replaces either; of equal ranks the left one goes first.
        """
        lefts, rights = self._edge(a, True), self._edge(b, False)
        i, j = len(lefts) - 1, len(rights) - 1
        while True:
            (left, left_until), (right, right_until) = lefts[i], rights[j]
            rank = self.ranks.get(left + right, NO_RANK)
            if rank < left_until and rank <= right_until and rank != NO_RANK:
                return False
            if i == j == 0:
                return True
            if left_until <= right_until:
                i -= 1
            else:
                j -= 1

    def _move(self, state: State, byte: int) -> State:
        """Determinise one move: every entry under way, and a new one, goes on with the byte."""
        nodes = tuple(self.children[n][byte] for n in (*state.nodes, 0) if byte in self.children[n])
        target = self.states.get(nodes)
        if target is None:
            ends = tuple((self.depth[n], self.token[n]) for n in nodes if self.token[n] is not None)
            target = self.states[nodes] = State(nodes, ends)
        state.moves[byte] = target
        return target

    def _settled(self, starts: list[int], state: State) -> int:
        """The last place that the encodings before all entries under way have in common."""
        here = len(starts) - 1
        places = {here, *(here - self.depth[n] for n in state.nodes if self.children[n])}
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(starts[latest])
        return places.pop()

    @staticmethod
    def _path(tokens: list[int], starts: list[int], place: int) -> list[int]:
        path = []
        while place:
            path.append(tokens[place])
            place = starts[place]
        return path[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.fits) >= MAX_PAIRS:
            self.fits.clear()
        fits, state, emitted = self.fits, self.start, []
        # For every prefix since the last emission: its last token, and where that starts.
        tokens, starts = [None], [0]
        for byte in piece:
            state = state.moves.get(byte) or self._move(state, byte)
            for length, token in state.ends:
                before = tokens[-length]
                if before is not None:
                    fit = fits.get((before, token))
                    if fit is None:
                        fit = fits[before, token] = self._fit(before, token)
                    if not fit:
                        continue
                starts.append(len(tokens) - length)
                tokens.append(token)
                break
            if len(tokens) > EMIT_BYTES and (cut := self._settled(starts, state)):
                emitted += self._path(tokens, starts, cut)
                tokens, starts = tokens[cut:], [max(0, s - cut) for s in starts[cut:]]
        return emitted + self._path(tokens, starts, len(tokens) - 1)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        split = self.split_any if self.wide.search(text) else self.split
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, split.findall(text))), dtype="<i4")

    def decode(self, ids) -> str:
        """The text of token ids; a character may span tokens, and broken ones become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for start in range(0, len(ids), DECODE_TOKENS):
            block = ids[start : start + DECODE_TOKENS]
            out.append(machine.decode(b"".join(map(self.bytes_of.__getitem__, block))))
        out.append(machine.decode(b"", final=True))
        return "".join(out)


def _with_column(docs: DataFrame, source: str, name: str, kind: T.DataType, make) -> DataFrame:
    """Add the column that `make` builds from an Arrow array of `source`; a column of that name is replaced."""
    kept = [f for f in docs.schema.fields if f.name != name]
    docs = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(f"`{source}`").alias("_source"))
    schema = T.StructType([*kept, T.StructField(name, kind)])

    def scan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, OUT_ROWS):
                batch = whole.slice(start, OUT_ROWS)
                columns = batch.columns[:-1]
                yield pa.RecordBatch.from_arrays([*columns, make(batch.column(len(columns)))], schema.names)

    return docs.mapInArrow(scan, schema)


def encode(docs: DataFrame, encoder: Encoder, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of every text as an array of int; a null or empty text has none.

    All rows and columns stay.  A column already named `ids_col` is replaced.
    """
    shared = share(docs.sparkSession, encoder)

    def make(texts: pa.Array) -> pa.Array:
        ids = [shared().encode(t) if t else np.empty(0, np.int32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return _with_column(docs, text_col, ids_col, T.ArrayType(T.IntegerType()), make)


def decode(docs: DataFrame, encoder: Encoder, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids; null ids give an empty text."""
    shared = share(docs.sparkSession, encoder)

    def make(ids: pa.Array) -> pa.Array:
        texts = (shared().decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in ids)
        return pa.array(texts, pa.string())

    return _with_column(docs, ids_col, text_col, T.StringType(), make)
