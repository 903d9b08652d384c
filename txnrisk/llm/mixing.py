"""Mix documents of several sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents and is served words in proportion
to its weight.  A document's virtual finish time is the number of its source's
words up to and including it, divided by the weight; a source that runs out is
queued again, a limited number of times.  In the order of virtual finish times
the queues progress evenly, so cutting that order at one virtual time gives every
source its target.  That time follows from the sources' totals alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.lines import row_key
from txnrisk.session import shared_dir

# Documents that one running sum covers on average; the sums of such runs are added up next.
RUN_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Rows (source, source_size, weight, target, cut) from rows (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  They share
    `budget` times all words by weight.  No target passes `repeats` times its
    source; what is over is shared again among the others.  `cut` is the virtual
    time at which every source has been served its target.
    """
    # One row per source: a catalogue of data sets, small beside the documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    # A source is full when the virtual time reaches this; sources fill up in that order.
    full = F.col("source_size") * repeats / F.col("weight")
    filling = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * budget - F.coalesce(
        F.sum(F.col("source_size") * repeats).over(before), F.lit(0)
    )
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # The first source that the rest of the budget cannot fill, or the last source, sets the time.
    timed = weighted.withColumn("full", full).withColumn("time", left / weight_left)
    timed = timed.withColumn("place", F.row_number().over(filling))
    cut = F.coalesce(
        F.min(F.when(F.col("time") <= F.col("full"), F.struct("place", "time"))).over(all_rows)["time"],
        F.max("full").over(all_rows),
    )
    target = F.least(F.col("source_size") * float(repeats), F.col("cut") * F.col("weight"))
    return timed.withColumn("cut", cut).select("source", "source_size", "weight", target.alias("target"), "cut")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    budget: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Rows (id column, key, size, source_size, target, copies, taken, virtual_finish, virtual_round), one for
    every row of `docs`.  A source's next copies finish a `virtual_round` later.

    `copies` says how often the mix takes the document, at most `repeats` times,
    and `taken` the words this makes.  A copy is taken when its middle is served
    by the cut, so a source misses its target by half a document at most.  The
    shuffle is a hash of id and text, so reruns agree; rows that repeat an id are
    documents of their own.  Null and empty texts have size 0, a null source is a
    source like any other, and an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        row_key(id_col, text_col).alias("key"),
        F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
    ).checkpoint()
    runs = 1 << max(0, math.ceil(math.log2(max(1, sizes.count()) / RUN_ROWS)))
    dealt = sizes.withColumn("order", F.xxhash64(F.lit(seed), "key")).withColumn(
        "run", F.pmod(F.shiftright("order", 40), F.lit(runs)).cast("int")
    )
    pieces = dealt.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("start", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)))
    targets = source_targets(pieces.groupBy("source").agg(F.sum("run_size").alias("source_size")), weights, budget, repeats)
    starts = starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), F.col("run").alias("piece"), "start", "source_size", "weight", "target", "cut"
    )
    within = Window.partitionBy("source", "run").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, 0)
    queued = dealt.withColumn("served", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("run") == F.col("piece"))
    )
    finish = (F.col("start") + F.col("served")) / F.col("weight")
    middle = finish - F.col("size") / 2 / F.col("weight")
    rounds = [middle + F.col("source_size") * k / F.col("weight") <= F.col("cut") for k in range(repeats)]
    copies = sum((taken.cast("int") for taken in rounds), F.lit(0))
    return queued.select(
        F.col("id").alias(id_col),
        "key",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        finish.alias("virtual_finish"),
        (F.col("source_size") / F.col("weight")).alias("virtual_round"),
    )


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mix, repeated as often as it takes them, in the global order of virtual finish times.

    Columns are those of `docs`.  Rows with equal id and text are taken alike; rows without an id are documents
    like any other.
    """
    taken = (
        mix.filter("copies > 0")
        .groupBy("key")
        .agg(F.max("copies").alias("copies"), F.min(F.struct("virtual_finish", "virtual_round")).alias("time"))
    )
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row_key(id_col, text_col).alias("key"))
    copies = keyed.join(taken, "key").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    order = F.col("time.virtual_finish") + F.col("copy") * F.col("time.virtual_round")
    return copies.orderBy(order, "key").select(*(F.col("doc")[c].alias(c) for c in docs.columns))
