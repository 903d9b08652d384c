"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its lower-cased words.  Words are put in order of rarity, so
two sets whose Jaccard similarity reaches the threshold share a word among the
rarest few of each.  Only lines that meet in such a word are paired, and only if
their sizes still allow the similarity and a 128-bit parity of each set does not rule
it out.  What is left is verified on the whole sets.

Only the rarest words move to where lines meet, packed into arrays; the sets stay
where they were written, until a pair names them.  Many near copies of one line would
pair up with each other, so every line is first tried against the earliest line that
it meets at each word; only lines without a match there are tried against all.

Words are held as 32-bit hashes; two given words share one with a probability of one
in four billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.lines import drop_lines, has_word, one_of_each, row_key
from txnrisk.llm.slots import count_slots
from txnrisk.session import run_dir, shared_dir

# Words are counted in this many hashed classes; the table of counts has a fixed size.
RARITY_CLASSES = 1 << 20
# Documents are dealt into this many ranges of ids, to tell early lines from late ones.
AGES = 60
# Pairs up to this number (16 bytes each) are broadcast to pick out the sets that they name.
BROADCAST_PAIRS = 1_000_000
# Documents read in one step, and words of all lines for one task that pairs them.
STEP_DOCUMENTS = 200
WORDS_PER_TASK = 1 << 21
PACKED = ("word", "set", "parity", "more_parity", "size", "place", "age")
# Words are hashed as polynomials of their bytes, each byte standing for a random number.
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(64).integers(0, 1 << 64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word of a text's bytes starts, and its 32-bit hash; the last byte is white space."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.cumsum(_BYTES[data] * powers)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    # Dividing by the power of the first byte makes the hash independent of the place.
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    hashed = (sums[ends - 1] - before) * back[starts]
    return starts, ((hashed ^ hashed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def _mix(words: np.ndarray) -> np.ndarray:
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _word_sets(documents: DataFrame, min_words: int) -> DataFrame:
    """Rows (id, key, age, line, set, words) for all lines of (id, key, age, text) with enough distinct words."""
    kind = documents.schema["id"].dataType.simpleString()

    def scan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, STEP_DOCUMENTS):
                batch = whole.slice(start, STEP_DOCUMENTS)
                texts = [text or b"" for text in batch.column(3).to_pylist()]
                data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
                starts, hashed = _hash_words(data)
                ends = np.flatnonzero(data == 10)
                last = np.searchsorted(ends, np.cumsum([len(text) + 1 for text in texts]) - 1)
                n_lines = np.diff(last, prepend=-1)
                of = np.repeat(np.arange(len(texts)), n_lines)
                places = np.arange(len(ends)) - np.repeat(last + 1 - n_lines, n_lines)
                # The distinct words of every line, line by line.
                found = np.unique(np.searchsorted(ends, starts).astype(np.uint64) << np.uint64(32) | hashed)
                line, hashed = (found >> np.uint64(32)).astype(np.int64), found.astype(np.uint32)
                sizes = np.bincount(line, minlength=len(ends))
                kept = (sizes >= min_words) & batch.column(3).is_valid().to_numpy(zero_copy_only=False)[of]
                hashed = hashed[kept[line]]
                # Sums wrap around, so they do not depend on the order of the words.
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(hashed))])
                of, places, ends = of[kept], places[kept], np.concatenate([[0], np.cumsum(sizes[kept])])
                sets = (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashed.view(np.int32)))
                rows = batch.select([0, 1, 2]).take(pa.array(of, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(places.astype(np.int32)), pa.array(sets), words], ["id", "key", "age", "line", "set", "words"]
                )

    return documents.select("id", "key", "age", "text").mapInArrow(
        scan, f"id {kind}, key bigint, age int, line int, set bigint, words array<int>"
    )


def _ages(docs: DataFrame, id_col: str) -> Column:
    """The range of ids that a document falls into, from 0 for the smallest; ids of one range may come in any order."""
    ids = docs.select(F.col(f"`{id_col}`").alias("id")).filter("id IS NOT NULL")
    lowest = ids.repartitionByRange(AGES, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("id"))
    found = sorted(r["id"] for r in lowest.collect())
    kind = docs.select(f"`{id_col}`").schema[0].dataType
    bounds = F.array(*(F.lit(x).cast(kind) for x in found)) if found else F.array().cast("array<int>")
    return F.when(F.col(f"`{id_col}`").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda x: x <= F.col(f"`{id_col}`"))))


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of the column `words`, and the number of words of every row."""
    words = batch.column(batch.schema.get_field_index("words"))
    return words.flatten().to_numpy(zero_copy_only=False).view(np.uint32), words.value_lengths().to_numpy(zero_copy_only=False)


def _rarity(found: DataFrame) -> np.ndarray:
    """How many lines hold a word of every class."""

    def places(batches):
        for batch in batches:
            yield (_flat(batch)[0] % RARITY_CLASSES).astype(np.int64)

    return count_slots(found.select("words"), RARITY_CLASSES // 2, places).ravel()


def _meetings(found: DataFrame, rarity: np.ndarray, similarity: float, tasks: int, open_words: np.ndarray | None = None) -> DataFrame:
    """The rarest words of every set, with its size, parity and age, packed into arrays and dealt out by word."""
    # Finer than the order of magnitude, and below 2^12.
    order = np.floor(np.log2(rarity + 1.0) * 100).astype(np.uint64)
    shared = found.sparkSession.sparkContext.broadcast((order, open_words))

    def scan(batches):
        order, open_words = shared.value
        for batch in batches:
            sets, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            words, sizes = _flat(batch)
            sizes = sizes.astype(np.int64)
            # Smaller sets are similar to equal ones only.
            is_long = (sizes > 0) & (sizes >= (sizes + 1) * similarity - 1e-6)
            words = words[np.repeat(is_long, sizes)]
            sets, sizes, ages = sets[is_long], sizes[is_long], batch.column(1).to_numpy()[is_long]
            if not len(sets):
                continue
            starts = np.cumsum(sizes) - sizes
            of = np.repeat(np.arange(len(sets)), sizes)
            bit = _mix(words) >> np.uint64(57)
            one = np.uint64(1) << (bit & np.uint64(63))
            parity = np.bitwise_xor.reduceat(np.where(bit < 64, one, np.uint64(0)), starts)
            more_parity = np.bitwise_xor.reduceat(np.where(bit < 64, np.uint64(0), one), starts)
            ranked = np.sort(of.astype(np.uint64) << np.uint64(44) | order[words % RARITY_CLASSES] << np.uint64(32) | words)
            place = np.arange(len(of)) - starts[of]
            rarest = place <= np.floor(sizes * (1 - similarity) + 1e-6)[of]
            word, of, place = ranked[rarest].astype(np.uint32), of[rarest], place[rarest]
            if open_words is not None:
                is_open = open_words[word % RARITY_CLASSES]
                word, of, place = word[is_open], of[is_open], place[is_open]
            part = (word // np.uint32(7)) % np.uint32(tasks)
            by_part = np.argsort(part, kind="stable")
            word, of, place, part = word[by_part], of[by_part], place[by_part], part[by_part]
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            small = np.min_scalar_type(int(sizes.max()))
            columns = [word, sets[of], parity[of], more_parity[of], sizes[of].astype(small), place.astype(small), ages[of].astype(np.uint8)]
            packed = [pa.array([c[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(of)])], pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts].astype(np.int32)), *packed], ["part", *PACKED])

    schema = "part int, " + ", ".join(f"{c} binary" for c in PACKED)
    return found.select("set", "age", "words").mapInArrow(scan, schema).repartition(tasks, "part")


def _unpack(batches) -> list[np.ndarray]:
    """The columns of PACKED, sorted by word and size, without repeated rows."""
    kinds = (np.uint32, np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64)
    columns = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for row in zip(*(batch.column(c) for c in range(1, 1 + len(PACKED)))):
            buffers = [value.as_buffer() for value in row]
            n = buffers[0].size // 4
            for column, buffer in zip(columns, buffers):
                column.append(np.frombuffer(buffer, f"u{buffer.size // n}").astype(column[0].dtype))
    word, sets, *_, size, _, age = columns = list(map(np.concatenate, columns))
    # Of equal sets, the earliest.
    by = np.lexsort((age, sets, size, word))
    new = np.ones(len(word), dtype=bool)
    new[1:] = (np.diff(word[by]) != 0) | (np.diff(sets[by]) != 0)
    return [c[by[new]] for c in columns]


def _possible(columns: list[np.ndarray], similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of rows that share a word and may be similar; no i and no j is twice in one step."""
    word, _, parity, more_parity, size, place, _ = columns
    least, share = size * similarity - 1e-6, similarity / (1 + similarity)
    i, back = np.arange(1, len(word)), 0
    while len(i):
        back += 1
        i = i[i >= back]
        j = i - back
        # Sizes grow within a word, so a row that is too large for this one is too large for all before it.
        near = (word[i] == word[j]) & (size[j] >= least[i])
        i, j = i[near], j[near]
        both = size[i] + size[j]
        overlap = both * share - 1e-6
        differing = np.bitwise_count(parity[i] ^ parity[j]).astype(np.int64) + np.bitwise_count(more_parity[i] ^ more_parity[j])
        hit = (differing <= both - 2 * overlap) & (np.minimum(size[i] - place[i], size[j] - place[j]) >= overlap)
        yield i[hit], j[hit]


def _earliest_pairs(met: DataFrame, similarity: float) -> DataFrame:
    """Rows (a, b, word): set a and the earliest set b that it may be similar to at a word, which is null if b is the only one."""

    def scan(batches):
        columns = _unpack(batches)
        word, sets, *_, age = columns
        rank = (age.astype(np.uint64) << np.uint64(56)) | (sets.view(np.uint64) >> np.uint64(8))
        best, lowest = np.full(len(word), -1), np.full(len(word), np.iinfo(np.uint64).max)
        several = np.zeros(len(word), dtype=bool)
        for i, j in _possible(columns, similarity):
            for x, y in ((i, j), (j, i)):
                earlier = age[y] <= age[x]
                x, y = x[earlier], y[earlier]
                several[x] |= best[x] >= 0
                lower = (rank[y] < lowest[x]) | (best[x] < 0)
                x, y = x[lower], y[lower]
                best[x], lowest[x] = y, rank[y]
        x = np.flatnonzero(best >= 0)
        at = pa.array(word[x].view(np.int32), mask=~several[x])
        yield pa.RecordBatch.from_arrays([pa.array(sets[x]), pa.array(sets[best[x]]), at], ["a", "b", "word"])

    return met.mapInArrow(scan, "a bigint, b bigint, word int")


def _all_pairs(met: DataFrame, open_sets: np.ndarray, similarity: float) -> DataFrame:
    """Rows (a, b): every set a of an open class and all sets b, not of a later age, that it may be similar to."""
    shared = met.sparkSession.sparkContext.broadcast(open_sets)

    def scan(batches):
        columns = _unpack(batches)
        _, sets, *_, age = columns
        is_open = shared.value[sets % RARITY_CLASSES]
        for i, j in _possible(columns, similarity):
            for x, y in ((i, j), (j, i)):
                kept = is_open[x] & (age[y] <= age[x])
                if kept.any():
                    yield pa.RecordBatch.from_arrays([pa.array(sets[x[kept]]), pa.array(sets[y[kept]])], ["a", "b"])

    return met.mapInArrow(scan, "a bigint, b bigint").distinct()


def _classes(rows: DataFrame, column: Column) -> np.ndarray:
    """Which of the classes the values of a column fall into."""
    found = np.zeros(RARITY_CLASSES, dtype=bool)
    classes = rows.select(F.pmod(column, F.lit(RARITY_CLASSES)).cast("int").alias("class")).distinct()
    found[[r["class"] for r in classes.collect()]] = True
    return found


def _later(pairs: DataFrame, found: DataFrame, similarity: float, path: str) -> DataFrame:
    """Of every pair (a, b) of sets that is similar enough on the whole sets, the one that first occurs later."""
    pairs.write.parquet(path)
    pairs = pairs.sparkSession.read.parquet(path)
    in_pairs = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    small = pairs.count() <= BROADCAST_PAIRS
    named = found.join(F.broadcast(in_pairs) if small else in_pairs, "set", "left_semi")
    named = named.groupBy("set").agg(F.min(F.struct("id", "line", "key")).alias("first"), F.first("words").alias("words"))
    both = pairs
    for end in ("a", "b"):
        both = both.join(named.select(*(F.col(c).alias(f"{end}_{c}") for c in named.columns)), F.col(end) == F.col(f"{end}_set"))
    shared = F.size(F.array_intersect("a_words", "b_words"))
    union = F.size("a_words") + F.size("b_words") - shared
    order = [F.struct(F.col(f"{end}_first").alias("first"), F.col(end).alias("set")) for end in ("a", "b")]
    later = F.greatest(*order)["set"]
    return both.filter(shared >= union * similarity - 1e-9).select(later.alias("set")).distinct()


def repeated_lines(
    docs: DataFrame, similarity: float = 0.8, min_words: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows (id column, key, n_lines, n_removed, lines), one for every row of `docs`.

    A line is removed if an earlier line, by id and place, has the same set of
    words or one of at least the given Jaccard similarity; `lines` lists the places
    of removed lines from 0.  Lines with under `min_words` distinct words, by default
    only blank ones, always stay and are not counted in `n_lines`.  A line written
    without spaces is one word, so it goes if it is repeated exactly.  Null
    and empty texts have no lines, an empty table gives an empty result, and rows
    that repeat an id are documents of their own: of equal rows, one keeps its lines.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    out = run_dir(spark, "repeated_lines")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    text = F.col(f"`{text_col}`")
    names = (F.col(f"`{id_col}`").alias("id"), row_key(id_col, text_col).alias("key"))
    lowered = docs.select(*names, _ages(docs, id_col).alias("age"), F.lower(text).cast("binary").alias("text"))
    found = written(_word_sets(lowered, min_words), "sets")

    rarity = _rarity(found)
    tasks = int(rarity.sum()) // WORDS_PER_TASK + spark.sparkContext.defaultParallelism
    pairs = written(_earliest_pairs(_meetings(found, rarity, similarity, tasks), similarity), "earliest")
    # Most sets go by the one that they meet at most words, so few need their other pairs.
    often = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).groupBy("a").agg(F.max(F.struct("n", "b"))["b"].alias("b"))
    removed = written(_later(often, found, similarity, f"{out}/often"), "matched")
    others = pairs.join(removed, F.col("a") == F.col("set"), "left_anti").select("a", "b").distinct()
    others = others.join(spark.read.parquet(f"{out}/often"), ["a", "b"], "left_anti")
    removed = removed.union(written(_later(others, found, similarity, f"{out}/others"), "matched_others"))
    still_open = pairs.filter("word IS NOT NULL").join(removed, F.col("a") == F.col("set"), "left_anti")
    open_words = _classes(still_open, F.col("word").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))
    if open_words.any():
        met = _meetings(found, rarity, similarity, tasks, open_words)
        rest = _all_pairs(met, _classes(still_open, F.col("a")), similarity).join(removed, F.col("a") == F.col("set"), "left_anti")
        removed = removed.union(_later(rest, found, similarity, f"{out}/rest"))

    sets = found.groupBy("set").agg(F.min(F.struct("id", "line", "key")).alias("first"))
    staying = sets.join(removed, "set", "left_anti")
    kept = staying.groupBy(F.col("first.key").alias("kept_key")).agg(F.collect_list("first.line").alias("kept"))
    places = found.groupBy(F.col("key").alias("places_key")).agg(F.sort_array(F.collect_set("line")).alias("compared"))
    # Written once, so that equal rows are told apart by the same numbers wherever they are read.
    rows = written(docs.select(*names, F.monotonically_increasing_id().alias("row")), "rows")
    equal = rows.groupBy(F.col("key").alias("equal_key")).agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    equal = equal.filter("n > 1").drop("n")
    is_later = F.coalesce(F.col("row") != F.col("first_row"), F.lit(False))
    none = F.array().cast("array<int>")
    return (
        rows.join(places, F.col("key") == F.col("places_key"), "left")
        .join(kept, F.col("key") == F.col("kept_key"), "left")
        .join(equal, F.col("key") == F.col("equal_key"), "left")
        .withColumn("compared", F.coalesce("compared", none))
        .withColumn("lines", F.array_except("compared", F.coalesce(F.when(~is_later, F.col("kept")), none)))
        .select(
            F.col("id").alias(id_col),
            "key",
            F.size("compared").cast("bigint").alias("n_lines"),
            F.size("lines").cast("bigint").alias("n_removed"),
            "lines",
        )
    )


def drop_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their removed lines; those that lose their last word go.  Columns are those of `docs`."""
    # Of equal rows, the first has the fewest removed lines, and the others have none left.
    hit = repeats.groupBy("key").agg(F.min_by("lines", "n_removed").alias("lines")).filter(F.size("lines") > 0)
    left = drop_lines(one_of_each(docs, repeats, text_col, id_col), hit, text_col, id_col)
    return left.filter(has_word(F.col(f"`{text_col}`")))
