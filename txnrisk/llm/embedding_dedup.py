"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of one label are projected on random directions.  Two vectors collide in a
projection if one lies in a window centred at the other.  Near vectors collide in
almost all projections and others in few, so only pairs with enough collisions are
verified by their cosine.  The window and the count follow from the wanted recall.
The first projection also deals out the work: linked vectors never differ in it by
more than their distance, so cells of that width need to meet only themselves and
their neighbours, in tiles of bounded size.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.simhash import merge_roots
from txnrisk.operators.components import connected_components
from txnrisk.session import shared_dir

PROJECTIONS = 16
# Half the window, in standard deviations of a linked pair's difference.
WINDOW_SIGMAS = 2.0
RECALL = 0.9999
SEED = 11
# Vectors that a tile takes from each side, and those compared in one step.
TILE = 2048
STEP = 256


def needed_collisions(projections: int, sigmas: float, recall: float) -> int:
    """The largest count that pairs at the threshold reach with at least the given probability."""
    hit = 2 * NormalDist().cdf(sigmas) - 1
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def directions(size: int) -> np.ndarray:
    """Random unit vectors, one per row, the same ones for every call."""
    drawn = np.random.default_rng(SEED).standard_normal((PROJECTIONS, size))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float):
    """Yield index arrays (i, j) of the pairs of unit vectors a[i], b[j] with at least the given cosine."""
    size = a.shape[1]
    half = WINDOW_SIGMAS * math.sqrt(2 - 2 * cosine) / math.sqrt(size)
    needed = needed_collisions(PROJECTIONS, WINDOW_SIGMAS, RECALL)
    along = directions(size).T
    # Sorted by the first projection, the rows of b within reach of a step of a are one slice.
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    order_a, order_b = np.argsort(a @ along[:, 0]), np.argsort(b @ along[:, 0])
    on_a, on_b = (a[order_a] @ along).T.astype(np.float32), (b[order_b] @ along).T.astype(np.float32)
    for start in range(0, len(a), STEP):
        stop = min(start + STEP, len(a))
        low = np.searchsorted(on_b[0], on_a[0, start] - reach - 1e-6)
        high = np.searchsorted(on_b[0], on_a[0, stop - 1] + reach + 1e-6, side="right")
        count = np.zeros((stop - start, high - low), dtype=np.int8)
        for p, q in zip(on_a[:, start:stop], on_b[:, low:high]):
            count += np.abs(p[:, None] - q[None, :]) <= half
        i, j = np.nonzero(count >= needed)
        i, j = order_a[start + i], order_b[low + j]
        near = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
        yield i[near], j[near]


def _tiles(distinct: DataFrame) -> DataFrame:
    """Deal vectors (.., label, size, cell) out to tiles: (tile, side), side 2 where a slice meets itself."""
    group = ["label", "size", "cell"]
    by_cell = Window.partitionBy("label", "size").orderBy("cell")
    cells = distinct.groupBy(*group).count().withColumn("slices", F.ceil(F.col("count") / TILE).cast("int"))
    for name, beside, step in (("after", F.lead, 1), ("before", F.lag, -1)):
        adjacent = beside("cell").over(by_cell) == F.col("cell") + step
        cells = cells.withColumn(name, F.when(adjacent, beside("slices").over(by_cell)).otherwise(0))
    cells = cells.select(*(F.col(c).alias(f"{c}_") for c in group), "slices", "after", "before")
    on = F.col("label").eqNullSafe(F.col("label_")) & (F.col("size") == F.col("size_")) & (F.col("cell") == F.col("cell_"))
    own = F.pmod(F.xxhash64("vector"), F.col("slices")).cast("int")
    sliced = distinct.join(cells, on).withColumn("own", own)

    def tile(left_cell, left, right, side):
        return F.struct(F.xxhash64("label", "size", left_cell, left, right).alias("tile"), side.cast("int").alias("side"))

    def upto(n):
        return F.filter(F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1), lambda s: s < F.col(n))

    # Slices of one cell have ids from 0, those of the next cell from -1 down.
    meet = F.concat(
        F.transform(
            upto("slices"),
            lambda s: tile(
                F.col("cell"), F.least("own", s), F.greatest("own", s), F.when(s == F.col("own"), 2).otherwise((F.col("own") > s).cast("int"))
            ),
        ),
        F.transform(upto("after"), lambda s: tile(F.col("cell"), F.col("own"), -1 - s, F.lit(0))),
        F.transform(upto("before"), lambda s: tile(F.col("cell") - 1, s, -1 - F.col("own"), F.lit(1))),
    )
    return sliced.select("rep", "copies", "size", "vector", F.inline(meet))


def near_duplicates(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows (id column, n_links, component_id, kept), one for every row of `vectors`.

    Vectors of one label and length link if their cosine, in double precision,
    reaches the threshold.  Equal vectors are compared once and count as links of
    each other.  A null label, and a vector that is null, empty, zero or holds a null
    or non-finite number, links with nothing.  `component_id` is the smallest id
    reachable; `kept` marks it.  Rows with a null id link with nothing.  An empty
    table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.filter("id IS NOT NULL AND label IS NOT NULL").filter(finite & F.exists("vector", lambda x: x != 0))
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    width = math.sqrt(2 - 2 * cosine) * (1 + 1e-9)

    def project(batches):
        for batch in batches:
            cell = np.zeros(batch.num_rows, dtype=np.int32)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                first = _unit(batch.column("vector").take(pa.array(at)), size) @ directions(size)[0]
                cell[at] = np.floor(first / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    sized = distinct.withColumn("size", F.size("vector"))
    schema = T.StructType([*sized.schema.fields, T.StructField("cell", T.IntegerType())])
    celled = sized.mapInArrow(project, schema).checkpoint()
    kind = rows.schema["id"].dataType.simpleString()

    def connect(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side = table.column("side").to_numpy()
        unit = _unit(table.column("vector").combine_chunks(), table.column("size")[0].as_py())
        copies = table.column("copies").to_numpy()
        left = np.flatnonzero(side != 1)
        right = left if side[0] == 2 else np.flatnonzero(side == 1)
        links, root = np.zeros(len(side), dtype=np.int64), np.arange(len(side))
        for i, j in linked_pairs(unit[left], unit[right], cosine) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            apart = i != j
            i, j = i[apart], j[apart]
            np.add.at(links, i, copies[j])
            if side[0] != 2:  # a slice that meets itself yields both orders of a pair
                np.add.at(links, j, copies[i])
            root = merge_roots(root, i, j)
        hit = np.flatnonzero(links)
        rep = table.column("rep")
        return pa.table({"rep": rep.take(hit), "links": links[hit], "root": rep.take(root[hit])})

    links = _tiles(celled).groupBy("tile").applyInArrow(connect, f"rep {kind}, links bigint, root {kind}").checkpoint()
    components = connected_components(links, "rep", "root")
    totals = links.groupBy(F.col("rep").alias("linked")).agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(totals, F.col("rep") == F.col("linked"), "left")
        .join(components, F.col("rep") == F.col("node"), "left")
        .select(
            F.col("label").alias("label_"),
            F.col("vector").alias("vector_"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    same = (F.col("label") == F.col("label_")) & (F.col("vector") == F.col("vector_")) & F.col("id").isNotNull()
    component = F.coalesce("component", "id")
    return rows.join(classes, same, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
