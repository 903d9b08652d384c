"""Exact positions and running aggregates over a global order, without one-task windows.

A window with no partition key puts every row in one task.  Here the rows are
range-partitioned on the order instead, checkpointed so the sampled range
boundaries stay fixed, scanned within each partition by a vectorized pass, and
shifted by the totals of the earlier partitions.  The table of offsets has at
most one row per partition boundary, so broadcasting it is safe at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.session import shared_dir

_PART = "_part"


def range_parts(df: DataFrame) -> int:
    """Number of range partitions: the larger of the shuffle partitions and the default parallelism.

    A cluster sizes `spark.sql.shuffle.partitions` for its data, so range
    partitions grow with it.
    """
    spark = df.sparkSession
    base = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return base


def _ranged(df: DataFrame, keys: Sequence[str], parts: int | None) -> DataFrame:
    shared_dir(df.sparkSession)
    parts = parts or range_parts(df)
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return ordered.withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def nth_keys(df: DataFrame, order: Sequence[str], positions, parts: int | None = None) -> list[tuple | None]:
    """The order-key tuples of the rows at the given 1-based positions.

    `positions` is a list, or a function from the row count to a list, so that
    the count comes from the same pass.  A position below 1 or above the row
    count gives None.  Only partition counts and the selected keys reach the
    driver.
    """
    keyed = _ranged(df.select(*order), order, parts)
    counts = sorted((r[0], r[1]) for r in keyed.groupBy(_PART).count().collect())
    if callable(positions):
        positions = positions(sum(n for _, n in counts))
    located: list[tuple[int, int] | None] = []
    for pos in positions:
        before = 0
        found = None
        for part, n in counts:
            if before < pos <= before + n:
                found = (part, pos - before)
                break
            before += n
        located.append(found)
    wanted = sorted({loc for loc in located if loc is not None})
    keys: dict[tuple[int, int], tuple] = {}
    if wanted:
        # One job: number the rows of the few partitions that hold a wanted position.
        numbered = keyed.filter(F.col(_PART).isin(sorted({p for p, _ in wanted}))).withColumn(
            "_rn", F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
        )
        hit = F.lit(False)
        for part, local in wanted:
            hit = hit | ((F.col(_PART) == part) & (F.col("_rn") == local))
        for r in numbered.filter(hit).collect():
            keys[(r[_PART], r["_rn"])] = tuple(r[c] for c in order)
    return [None if loc is None else keys[loc] for loc in located]


def running(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    exclusive: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Running sums and maxima along `order` within `group`.

    Adds ``run_<c>`` for every column of `sums` and `maxes`.  With `exclusive`,
    a running value covers strictly earlier rows only: 0 for a sum and null for
    a max when there is none.  Null values are skipped.  Order keys should make
    rows unique within a group so that the result is deterministic.
    """
    group, order = list(group), list(order)
    if set(sums) & set(maxes):
        raise ValueError("a column can be summed or maximized, not both: its output is named run_<column>")
    keys = group + order
    ranged = _ranged(df, keys, parts)

    # Totals of each (group, partition) piece, then the carry each piece gets
    # from the earlier pieces of its group.  Only a piece that is not the first
    # of its group needs a carry: at most one per partition boundary.
    piece_aggs = [F.sum(F.col(c)).alias(f"t_{c}") for c in sums]
    piece_aggs += [F.max(F.col(c)).alias(f"t_{c}") for c in maxes]
    pieces = ranged.groupBy(*group, _PART).agg(*piece_aggs) if piece_aggs else ranged.groupBy(*group, _PART).count()
    w_prev = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum(f"t_{c}").over(w_prev).alias(f"c_{c}") for c in sums]
    carry_cols += [F.max(f"t_{c}").over(w_prev).alias(f"c_{c}") for c in maxes]
    carry_cols.append(F.count("*").over(Window.partitionBy(*group)).alias("_pieces"))
    carries = pieces.select(*group, _PART, *carry_cols).filter(F.col("_pieces") > 1).drop("_pieces")

    in_schema = ranged.schema
    out_schema = T.StructType(
        list(in_schema.fields) + [T.StructField(f"l_{c}", in_schema[c].dataType) for c in list(sums) + list(maxes)]
    )
    names = [f.name for f in out_schema.fields]

    def scan(batches):
        # Rows arrive sorted by group and order; only the last group of a batch
        # can continue into the next batch, so one carry suffices.
        carry_key = None
        carry: dict[str, float] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            if group:
                gkey = pd.Series(list(zip(*[pdf[g] for g in group])), index=pdf.index)
            else:
                gkey = pd.Series([()] * len(pdf), index=pdf.index)
            gid = pd.Series(np.cumsum((gkey != gkey.shift(1)).to_numpy()), index=pdf.index)
            cont = carry_key is not None and gkey.iloc[0] == carry_key
            first = (gid == gid.iloc[0]).to_numpy() if cont else np.zeros(len(pdf), dtype=bool)
            out = pdf.copy()
            for c in sums:
                vals = pdf[c].fillna(0)
                inc = vals.groupby(gid).cumsum() + np.where(first, carry.get(c, 0), 0)
                out[f"l_{c}"] = (inc - vals) if exclusive else inc
                carry[c] = inc.iloc[-1]
            for c in maxes:
                inc = pdf[c].astype("float64").groupby(gid).cummax()
                if cont and not pd.isna(carry.get(c)):
                    inc = inc.where(~first, np.fmax(inc.fillna(-np.inf), carry[c]))
                if exclusive:
                    prev = inc.groupby(gid).shift(1)
                    if cont:
                        prev.iloc[0] = carry.get(c)
                    out[f"l_{c}"] = prev
                else:
                    out[f"l_{c}"] = inc
                carry[c] = inc.iloc[-1]
            carry_key = gkey.iloc[-1]
            yield out[names]

    local = ranged.mapInPandas(scan, out_schema)
    joined = local.join(F.broadcast(carries), on=[*group, _PART], how="left")
    cols = [F.col(c) for c in df.columns]
    for c in sums:
        cols.append((F.col(f"l_{c}") + F.coalesce(F.col(f"c_{c}"), F.lit(0))).alias(f"run_{c}"))
    for c in maxes:
        cols.append(F.greatest(F.col(f"l_{c}"), F.col(f"c_{c}")).cast(df.schema[c].dataType).alias(f"run_{c}"))
    return joined.select(*cols)
