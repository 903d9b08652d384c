"""The sender-to-receiver account graph of the train window, as vertex and edge DataFrames.

Vertices are numbered densely in ascending binary string order with a
distributed running count.  Node statistics come from one grouped aggregate
over both ends of every transaction, which combines map-side, so busy accounts
do not overload a task.  Graph layers are joins of edges to vertex vectors and
grouped means; sampling keeps a bounded number of edges per vertex before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import MONEY_DECIMAL
from txnrisk.operators.lookup import lookup_join
from txnrisk.operators.ordering import running
from txnrisk.session import shared_dir

WINDOW_COLUMNS = ("seq", "account_id", "receiver_id", "amount", "is_fraud")


def vertices(window: DataFrame) -> DataFrame:
    """(account, node_id): distinct senders and receivers numbered 0..N-1 in string order."""
    accounts = (
        window.select(F.col("account_id").alias("account"))
        .union(window.select(F.col("receiver_id").alias("account")))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    numbered = running(accounts, order=["account"], sums=["one"])
    return numbered.select("account", (F.col("run_one") - 1).cast("long").alias("node_id"))


def edges(window: DataFrame, verts: DataFrame) -> DataFrame:
    """One edge per window transaction: edge_id = seq, src and dst node ids, amount and label."""
    src = verts.select(F.col("account").alias("account_id"), F.col("node_id").alias("src"))
    dst = verts.select(F.col("account").alias("receiver_id"), F.col("node_id").alias("dst"))
    joined = lookup_join(lookup_join(window, src, "account_id", "inner"), dst, "receiver_id", "inner")
    return joined.select(F.col("seq").alias("edge_id"), "src", "dst", "amount", "is_fraud")


def node_stats(window: DataFrame) -> DataFrame:
    """Per account: out- and in-degree, total sent and received, and the weak fraud label."""
    ends = window.select(
        F.explode(
            F.array(
                F.struct(F.col("account_id").alias("account"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                         F.col("amount").cast(MONEY_DECIMAL).alias("s"), F.lit(None).cast(MONEY_DECIMAL).alias("r"),
                         F.col("is_fraud").alias("f")),
                F.struct(F.col("receiver_id").alias("account"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                         F.lit(None).cast(MONEY_DECIMAL).alias("s"), F.col("amount").cast(MONEY_DECIMAL).alias("r"),
                         F.col("is_fraud").alias("f")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("account").agg(
        F.sum("o").cast("long").alias("out_degree"),
        F.sum("i").cast("long").alias("in_degree"),
        F.coalesce(F.sum("s").cast("double"), F.lit(0.0)).alias("total_sent"),
        F.coalesce(F.sum("r").cast("double"), F.lit(0.0)).alias("total_received"),
        F.when(F.max(F.col("f") == 1), 1).otherwise(0).alias("label"),
    )


STAT_COLUMNS = ("out_degree", "in_degree", "total_sent", "total_received")


def standardized_features(stats: DataFrame) -> DataFrame:
    """Add `features`: log1p of the four statistics, z-scored with the population deviation.

    A zero deviation counts as 1; a statistic at or below -1 gives a null
    feature, which the mean and deviation skip.
    """
    logs = stats.withColumns({f"_l{i}": F.log1p(F.col(c).cast("double")) for i, c in enumerate(STAT_COLUMNS)})
    aggs = []
    for i in range(len(STAT_COLUMNS)):
        aggs += [F.avg(f"_l{i}").alias(f"m{i}"), F.stddev_pop(f"_l{i}").alias(f"s{i}")]
    moments = logs.agg(*aggs).first()
    feats = []
    for i in range(len(STAT_COLUMNS)):
        mean = moments[f"m{i}"] if moments[f"m{i}"] is not None else 0.0
        sd = moments[f"s{i}"]
        sd = 1.0 if sd is None or sd == 0.0 else sd
        feats.append((F.col(f"_l{i}") - F.lit(mean)) / F.lit(sd))
    return logs.withColumn("features", F.array(*feats)).drop(*[f"_l{i}" for i in range(len(STAT_COLUMNS))])


def build_graph(window: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertex table, edge table) of a transaction window."""
    verts = vertices(window)
    stats = node_stats(window)
    table = standardized_features(stats.join(verts, "account"))
    table = table.select("account", "node_id", *STAT_COLUMNS, "label", "features")
    return table, edges(window, verts)


# An account with more fraud-labelled senders passes them on as bitmaps.
HUB_SENDERS = 256


def fraud_exposure(window: DataFrame, hub_senders: int = HUB_SENDERS) -> DataFrame:
    """(account, direct, indirect): distinct fraud-labelled accounts one and two edges before each account.

    Ordinary accounts pass the numbers of their fraud-labelled senders on, at most
    `hub_senders` rows per edge.  A busier account passes on bitmaps, each of 4 KB for
    32,768 numbers, which its receivers merge: no table holds a row for every sender and
    receiver of an account.
    """
    accounts = node_stats(window).select("account", "label")
    pairs = window.select(F.col("account_id").alias("u"), F.col("receiver_id").alias("v")).distinct()
    fraud = accounts.filter(F.col("label") == 1).select(F.col("account").alias("u"), F.lit(1).alias("one"))
    numbered = running(fraud, order=["u"], sums=["one"]).select("u", F.col("run_one").cast("bigint").alias("n"))
    sent = pairs.join(numbered, "u").checkpoint()
    hubs = sent.groupBy("v").count().filter(F.col("count") > hub_senders).select("v")
    onwards = pairs.select(F.col("u").alias("mid"), "v")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")
    bucket = F.bitmap_bucket_number("n").alias("bucket")

    few = sent.join(hubs, "v", "left_anti").select("n", F.col("v").alias("mid"))
    listed = few.join(onwards, "mid").select("v", "n").distinct()
    many = sent.join(hubs, "v", "left_semi").groupBy(F.col("v").alias("mid"), bucket).agg(bits)
    passed = many.join(onwards, "mid").groupBy("v", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    below_hubs = passed.select("v").distinct()
    merged = passed.unionByName(listed.join(below_hubs, "v", "left_semi").groupBy("v", bucket).agg(bits))
    merged = merged.groupBy("v", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    indirect = (
        listed.join(below_hubs, "v", "left_anti").groupBy("v").agg(F.count("*").alias("indirect"))
        .unionByName(merged.groupBy("v").agg(F.sum("n").alias("indirect")))
    )
    # An account that reaches itself in two edges is no exposure of its own.
    returned = sent.select("u", "v").join(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")), ["u", "v"])
    returned = returned.select(F.col("u").alias("v")).distinct().withColumn("self", F.lit(1))
    direct = sent.filter(F.col("u") != F.col("v")).groupBy("v").agg(F.count("*").alias("direct"))
    out = accounts.select(F.col("account").alias("v"))
    for found in (direct, indirect, returned):
        out = out.join(found, "v", "left")
    n = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("direct", "indirect", "self")}
    return out.select(F.col("v").alias("account"), n["direct"].alias("direct"), (n["indirect"] - n["self"]).alias("indirect"))


def sample_in_edges(edge_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Up to k distinct incoming edges per vertex, drawn by a seeded hash of the edge id.

    The rank filter is pushed below the shuffle as a per-group limit, so a hub
    receiver contributes at most k rows from every map task.
    """
    key = F.xxhash64(F.lit(seed), F.col("edge_id"))
    w = Window.partitionBy("dst").orderBy(key, F.col("edge_id"))
    return edge_df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def sample_neighbors(edge_df: DataFrame, fanout=(15, 10), seed: int = 42) -> DataFrame:
    """Two-hop incoming neighbourhood sample per seed vertex: (seed_node, hop, edge_id, src, dst)."""
    k1, k2 = fanout
    e = edge_df.select("edge_id", "src", "dst")
    # Both samples are read several times: their sizes and busy vertices decide how they are joined.
    shared_dir(edge_df.sparkSession)
    hop1 = sample_in_edges(e, k1, seed).checkpoint()
    hop2_pool = sample_in_edges(e, k2, seed + 1).checkpoint()
    firsts = hop1.select(F.col("dst").alias("seed_node"), "edge_id", "src", "dst", F.lit(1).alias("hop"))
    mids = hop1.select(F.col("dst").alias("seed_node"), F.col("src").alias("dst")).distinct()
    # A hub sender is the middle vertex of many seeds; the lookup join salts such keys.
    seconds = lookup_join(mids, hop2_pool, "dst", "inner").select(
        "seed_node", "edge_id", "src", "dst", F.lit(2).alias("hop")
    )
    return firsts.unionByName(seconds).select("seed_node", "hop", "edge_id", "src", "dst")


def stand_in_weight(kind: str, layer: int, i: int, j: int = 0) -> float:
    """Fixed stand-in weights for exact checks of graph inference without training."""
    if kind == "A":
        return ((3 * i + 5 * j + layer) % 7 - 3) / 8
    if kind == "C":
        return ((3 * i + 5 * j + layer + 2) % 7 - 3) / 8
    return ((i + layer) % 3 - 1) / 4


def _affine(vec: list[Column], weights) -> list[Column]:
    out = []
    for row in weights:
        acc = None
        for w, v in zip(row, vec):
            term = F.lit(float(w)) * v
            acc = term if acc is None else acc + term
        out.append(acc)
    return out


def mean_layer(node_vecs: DataFrame, edge_df: DataFrame, a, b, c, relu: bool) -> DataFrame:
    """h(v) = act(A . mean{x(u) : u->v} + b + C . x(v)) for every vertex; zero mean without in-edges.

    node_vecs has (node_id, v0..v{n-1}); every edge counts, parallel edges and self-loops included.
    """
    n_in = len(a[0])
    cols = [f"v{j}" for j in range(n_in)]
    msgs = lookup_join(edge_df.select("src", "dst"), node_vecs.withColumnRenamed("node_id", "src"), "src", "inner")
    means = msgs.groupBy(F.col("dst").alias("node_id")).agg(*[F.avg(cn).alias(f"m{j}") for j, cn in enumerate(cols)])
    both = node_vecs.join(means, "node_id", "left")
    m = [F.coalesce(F.col(f"m{j}"), F.lit(0.0)) for j in range(n_in)]
    x = [F.col(cn) for cn in cols]
    am, cx = _affine(m, a), _affine(x, c)
    out = []
    for i in range(len(a)):
        val = am[i] + F.lit(float(b[i])) + cx[i]
        out.append((F.greatest(val, F.lit(0.0)) if relu else val).alias(f"v{i}"))
    return both.select("node_id", *out)


def stand_in_layer(layer: int, n_out: int, n_in: int):
    a = [[stand_in_weight("A", layer, i, j) for j in range(n_in)] for i in range(n_out)]
    c = [[stand_in_weight("C", layer, i, j) for j in range(n_in)] for i in range(n_out)]
    b = [stand_in_weight("b", layer, i) for i in range(n_out)]
    return a, b, c


def node_vectors(table: DataFrame, col: str = "features", dim: int = 4) -> DataFrame:
    """(node_id, v0..) from an array column, nulls as 0.0."""
    return table.select("node_id", *[F.coalesce(F.col(col)[j], F.lit(0.0)).alias(f"v{j}") for j in range(dim)])
