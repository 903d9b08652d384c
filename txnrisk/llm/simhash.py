"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint sums up a text's word shingles in 64 bits; near copies differ in
few bits.  Equal fingerprints are first reduced to one row.  If two fingerprints
differ in at most r bits and are cut into r + 2 blocks, at least two blocks are
equal, so every link shows up in a bucket keyed by two blocks.  Buckets are
compared many pairs at a time: bit planes are stored vertically, one machine word
holding the same bit of 64 fingerprints, and carry-save counters add up the
differing bits of 64 pairs at once.  Words whose pairs all exceed the radius are
abandoned early.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.components import connected_components
from txnrisk.session import shared_dir

BITS = 64
SEED = 42
# Fingerprints of one bucket that one comparison tile takes from each side; larger buckets are cut into tiles.
TILE = 8192
# Rows compared together, and machine words handled in one step.
BATCH_ROWS = 65_536
STEP_WORDS = 16_384
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a text's lower-cased word shingles: a bit is 1 if set in over half the shingle hashes."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), BATCH_ROWS):
        block = hashes[start : start + BATCH_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Rows (id, fingerprint), the fingerprint as a signed 64-bit number.  A null text has no words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(scan, f"id {kind}, fingerprint bigint")


def _carry_save(a, b, c):
    """Add three bits in every lane: the sum bit and the carry."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _above(planes, limit: int):
    """Lanes whose number, given as planes from the highest bit down, exceeds `limit`."""
    above, equal = np.zeros_like(planes[0]), np.full_like(planes[0], _ALL)
    for place, plane in zip(range(len(planes) - 1, -1, -1), planes):
        if limit >> place & 1:
            equal = equal & plane
        else:
            above |= equal & plane
            equal = equal & ~plane
    return above


def _vertical(values: np.ndarray, spare_words: int) -> np.ndarray:
    """Bit planes of the values: row b holds bit b of all values, 64 to a word."""
    padded = np.zeros(-(-len(values) // BITS) * BITS, dtype="<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    return np.pad(planes, ((0, 0), (0, spare_words)))


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int):
    """Yield index arrays (i, j), i < j, of all pairs of one group that differ in at most `radius` bits.

    `group` is sorted.  Each value is compared with its 1st, 2nd, ... successor,
    for all groups together; one step takes several distances between places.
    """
    if not 0 <= radius <= 7:
        raise ValueError("the counters hold radii from 0 to 7")
    n = len(values)
    if n < 2:
        return
    ends = np.searchsorted(group, group, side="right")
    after = (ends - np.arange(n) - 1).astype(np.int32)  # successors in the same group
    longest = int(after.max())
    width = -(-n // BITS)
    planes = _vertical(values, longest // BITS + 2)
    after = np.pad(after, (0, width * BITS - n))
    at_once = max(1, STEP_WORDS // width)
    for first in range(1, longest + 1, at_once):
        shifts = np.arange(first, min(first + at_once, longest + 1))
        valid = np.packbits(after[None, :] >= shifts[:, None], axis=1, bitorder="little").view("<u8").ravel()
        live = np.flatnonzero(valid)
        far = ~valid[live]
        word, shift = live % width, shifts[live // width]
        there, low = word + shift // BITS, (shift % BITS).astype(np.uint64)
        high = np.uint64(BITS - 1) - low
        ones, twos, fours = (np.zeros(len(live), dtype=np.uint64) for _ in range(3))
        for octet in range(0, BITS, 8):
            d = []
            for p in planes[octet : octet + 8]:
                moved = (p[there] >> low) | ((p[there + 1] << np.uint64(1)) << high)
                d.append(p[word] ^ moved)
            ones, two_a = _carry_save(ones, d[0], d[1])
            ones, two_b = _carry_save(ones, d[2], d[3])
            twos, four_a = _carry_save(twos, two_a, two_b)
            ones, two_a = _carry_save(ones, d[4], d[5])
            ones, two_b = _carry_save(ones, d[6], d[7])
            twos, four_b = _carry_save(twos, two_a, two_b)
            fours, eights = _carry_save(fours, four_a, four_b)
            far = far | eights | _above((fours, twos, ones), radius)
            keep = far != _ALL
            if not keep.all():
                live, far, word, there, low, high = (x[keep] for x in (live, far, word, there, low, high))
                ones, twos, fours = ones[keep], twos[keep], fours[keep]
                if not len(live):
                    break
        if len(live):
            at, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i = word[at] * BITS + lane
            yield i, i + shifts[live[at] // width]


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of i and j in `root`, which names the smallest member of every set."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def _bucket_keys(radius: int) -> list[int]:
    """Bit masks, each covering two of radius + 2 blocks of the fingerprint, as signed numbers."""
    cuts = [BITS * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges (src, dst) between representatives that connect all linked fingerprints of every bucket."""
    keys = F.array(
        *(
            F.struct(F.lit(k).cast("tinyint").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
            for k, m in enumerate(_bucket_keys(radius))
        )
    )
    rows = distinct.select("rep", "fingerprint", F.inline(keys))
    sizes = rows.groupBy("mask", "part").count().filter("count > 1")
    # A bucket over TILE rows is cut into slices, and every two slices meet in one tile.
    slices = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1),
        lambda s: F.xxhash64("mask", "part", F.least("own", s), F.greatest("own", s)),
    )
    tiles = (
        rows.join(sizes, ["mask", "part"])
        .withColumn("slices", slices)
        .withColumn("own", own)
        .select(F.explode(met).alias("tile"), "rep", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    kind = distinct.schema["rep"].dataType.simpleString()

    def connect(table: pa.Table):
        table = table.combine_chunks()
        values = table.column("fingerprint").to_numpy().view("<u8")
        root = np.arange(len(values))
        for i, j in near_pairs(values, np.cumsum(np.r_[0, np.diff(table.column("tile").to_numpy()) != 0]), radius):
            root = merge_roots(root, i, j)
        linked = np.flatnonzero(root != np.arange(len(root)))
        rep = table.column("rep")
        pairs = pa.table({"src": rep.take(linked), "dst": rep.take(root[linked])})
        return pairs.combine_chunks().to_batches()

    def scan(batches):
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            if rows >= BATCH_ROWS:
                table = pa.Table.from_batches(held)
                tile = table.column("tile").to_numpy()
                last = int(np.flatnonzero(np.r_[True, np.diff(tile) != 0])[-1])  # the last tile may go on
                if last:
                    yield from connect(table.slice(0, last))
                    held, rows = table.slice(last).to_batches(), len(tile) - last
        if held:
            yield from connect(pa.Table.from_batches(held))

    return tiles.mapInArrow(scan, f"src {kind}, dst {kind}").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, radius: int = 4
) -> DataFrame:
    """Rows (id column, fingerprint, component_id), one for every row of `docs`.

    Documents link when their fingerprints differ in at most `radius` bits;
    `component_id` is the smallest id reachable over links, the own id included.
    Texts that are null, empty or white space share the fingerprint zero and link
    like any other.  Rows that repeat an id count as documents of their own with
    the same id; a row with a null id keeps a null id.  Other columns are ignored,
    whatever their names.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, width).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("rep"))
    components = connected_components(_links(distinct.filter("rep IS NOT NULL"), radius))
    classes = distinct.join(components, F.col("rep") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(classes, F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
