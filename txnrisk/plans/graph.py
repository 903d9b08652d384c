"""Jobs over the train-window account graph.

The window is the train side of the historical records only, so no test or
streaming label reaches the graph, its labels or anything learned from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.operators import graph as G
from txnrisk.operators import sage as S
from txnrisk.operators.lookup import lookup_join
from txnrisk.plans.history import split_records
from txnrisk.session import run_dir


def graph_window(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Train records only, five columns."""
    return split_records(spark, data_dir, fraction).filter(F.col("split") == "train").select(*G.WINDOW_COLUMNS)


def _graph(spark, data_dir, fraction):
    window = graph_window(spark, data_dir, fraction).checkpoint(eager=True)
    table, edge_df = G.build_graph(window)
    return window, table, edge_df


def build_account_graph(
    spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION, out_dir: str | None = None
) -> DataFrame:
    """Write the vertex and edge tables of the train window and return the vertices."""
    out_dir = out_dir or run_dir(spark, "account_graph")
    _, table, edge_df = _graph(spark, data_dir, fraction)
    table.write.mode("overwrite").parquet(f"{out_dir}/vertices")
    edge_df.write.mode("overwrite").parquet(f"{out_dir}/edges")
    verts = spark.read.parquet(f"{out_dir}/vertices")
    summary = _summary(verts, spark.read.parquet(f"{out_dir}/edges")).first()
    print(f"account graph: {summary['nodes']} nodes, {summary['edges']} edges, {summary['fraud_nodes']} fraud nodes")
    return verts


def graph_vertices(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    return _graph(spark, data_dir, fraction)[1]


def graph_edges(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """One directed edge per train-window transaction over dense vertex numbers."""
    return _graph(spark, data_dir, fraction)[2]


def _summary(verts: DataFrame, edge_df: DataFrame) -> DataFrame:
    nodes = verts.agg(F.count("*").alias("nodes"), F.count_if(F.col("label") == 1).alias("fraud_nodes"))
    e = edge_df.agg(F.count("*").alias("edges"))
    row = nodes.first()
    return e.select(
        F.lit(row["nodes"]).cast("long").alias("nodes"),
        "edges",
        F.lit(row["fraud_nodes"]).cast("long").alias("fraud_nodes"),
        (F.lit(100.0) * F.lit(row["fraud_nodes"]) / F.lit(row["nodes"])).alias("fraud_node_pct"),
    )


def graph_summary(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Vertices, edges, fraud-labelled vertices and their percentage."""
    window = graph_window(spark, data_dir, fraction)
    stats = G.node_stats(window)
    return _summary(stats, window)


def class_weights(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Negatives / positives for train rows and for train-window graph vertices."""
    train = split_records(spark, data_dir, fraction).filter(F.col("split") == "train")
    rows = train.agg(F.count_if(F.col("is_fraud") != 1).alias("negatives"), F.count_if(F.col("is_fraud") == 1).alias("positives"))
    stats = G.node_stats(train.select(*G.WINDOW_COLUMNS))
    nodes = stats.agg(F.count_if(F.col("label") != 1).alias("negatives"), F.count_if(F.col("label") == 1).alias("positives"))
    both = rows.withColumn("scope", F.lit("train_rows")).unionByName(nodes.withColumn("scope", F.lit("graph_nodes")))
    both = both.checkpoint(eager=True)
    empty = [r["scope"] for r in both.filter(F.col("positives") == 0).collect()]
    if empty:
        raise ValueError(f"no positive labels in {empty}; a class weight is undefined")
    return both.select("scope", "negatives", "positives", (F.col("negatives") / F.col("positives")).alias("weight"))


def unseen_account_rates(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Test rows whose sender or receiver is not a train-window vertex."""
    recs = split_records(spark, data_dir, fraction).checkpoint(eager=True)
    window = recs.filter(F.col("split") == "train")
    accounts = window.select(F.col("account_id").alias("a")).union(window.select(F.col("receiver_id").alias("a"))).distinct()
    test = recs.filter(F.col("split") == "test").select("account_id", "receiver_id")
    s = accounts.select(F.col("a").alias("account_id"), F.lit(1).alias("s_known"))
    r = accounts.select(F.col("a").alias("receiver_id"), F.lit(1).alias("r_known"))
    flagged = lookup_join(lookup_join(test, s, "account_id"), r, "receiver_id")
    us, ur = F.col("s_known").isNull(), F.col("r_known").isNull()
    return flagged.agg(
        F.count("*").alias("test_rows"),
        F.count_if(us).alias("unseen_sender_rows"),
        F.count_if(ur).alias("unseen_receiver_rows"),
        F.count_if(us & ur).alias("unseen_both_rows"),
    )


def fraud_exposure_two_hops(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Distinct fraud-labelled accounts reaching each account in one edge, and in two edges."""
    return G.fraud_exposure(graph_window(spark, data_dir, fraction).checkpoint(eager=True))


def sample_neighbors(
    spark: SparkSession, data_dir: str, fanout=config.FANOUT, seed: int = 42, fraction: float = config.TRAIN_FRACTION
) -> DataFrame:
    """Two-hop incoming-edge neighbourhood sample per vertex, at most fanout[0] then fanout[1] edges."""
    edge_df = graph_edges(spark, data_dir, fraction).select("edge_id", "src", "dst").checkpoint()
    return G.sample_neighbors(edge_df, fanout, seed)


def _layer_outputs(spark, data_dir, fraction, layers: int):
    _, table, edge_df = _graph(spark, data_dir, fraction)
    table = table.checkpoint(eager=True)
    edge_df = edge_df.checkpoint(eager=True)
    vecs = G.node_vectors(table)
    a, b, c = G.stand_in_layer(1, 4, 4)
    h = G.mean_layer(vecs, edge_df, a, b, c, relu=True)
    if layers == 2:
        h = h.checkpoint(eager=True)
        a, b, c = G.stand_in_layer(2, 4, 4)
        h = G.mean_layer(h, edge_df, a, b, c, relu=False)
    out = h.join(table.select("node_id", "account"), "node_id")
    return out.select("node_id", "account", F.array(*[F.col(f"v{i}") for i in range(4)]).alias("vec"))


def sage_layer_fixed(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """One mean-aggregating layer with fixed stand-in weights over the full train-window graph."""
    return _layer_outputs(spark, data_dir, fraction, 1).withColumnRenamed("vec", "h")


def fixed_weight_embeddings(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Two stand-in layers (the second without relu): exact graph inference without training."""
    return _layer_outputs(spark, data_dir, fraction, 2).withColumnRenamed("vec", "z")


_WINDOW_SQL = """
rec AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1),
valid AS (SELECT * FROM rec WHERE amount IS NOT NULL AND nameDest IS NOT NULL AND oldbalanceOrg IS NOT NULL
  AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL),
ordered AS (SELECT *, row_number() OVER (ORDER BY step, seq) AS pos, count(*) OVER () AS n FROM valid),
win AS (SELECT seq, nameOrig AS account_id, nameDest AS receiver_id, amount, isFraud AS is_fraud FROM ordered
        WHERE pos <= floor(floor(n * 0.8) * 0.8)),
test AS (SELECT nameOrig AS account_id, nameDest AS receiver_id FROM ordered
         WHERE pos > floor(floor(n * 0.8) * 0.8) AND pos <= floor(n * 0.8)),
verts AS (SELECT account, row_number() OVER (ORDER BY account) - 1 AS node_id FROM
          (SELECT account_id AS account FROM win UNION SELECT receiver_id FROM win)),
labels AS (SELECT account, max(is_fraud) AS label FROM
          (SELECT account_id AS account, is_fraud FROM win UNION ALL SELECT receiver_id, is_fraud FROM win) GROUP BY account)
"""

GRAPH_WINDOW_SQL = f"WITH {_WINDOW_SQL} SELECT * FROM win"

GRAPH_EDGES_SQL = f"""
WITH {_WINDOW_SQL}
SELECT seq AS edge_id, s.node_id AS src, d.node_id AS dst, amount, is_fraud
FROM win JOIN verts s ON s.account = win.account_id JOIN verts d ON d.account = win.receiver_id
"""

GRAPH_SUMMARY_SQL = f"""
WITH {_WINDOW_SQL}
SELECT (SELECT count(*) FROM labels) AS nodes, (SELECT count(*) FROM win) AS edges,
  (SELECT count(*) FROM labels WHERE label = 1) AS fraud_nodes,
  100.0 * (SELECT count(*) FROM labels WHERE label = 1) / (SELECT count(*) FROM labels) AS fraud_node_pct
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_WINDOW_SQL}
SELECT 'train_rows' AS scope, count(*) FILTER (WHERE is_fraud <> 1) AS negatives, count(*) FILTER (WHERE is_fraud = 1) AS positives,
  (count(*) FILTER (WHERE is_fraud <> 1))::DOUBLE / count(*) FILTER (WHERE is_fraud = 1) AS weight FROM win
UNION ALL
SELECT 'graph_nodes', count(*) FILTER (WHERE label <> 1), count(*) FILTER (WHERE label = 1),
  (count(*) FILTER (WHERE label <> 1))::DOUBLE / count(*) FILTER (WHERE label = 1) FROM labels
"""

UNSEEN_ACCOUNT_RATES_SQL = f"""
WITH {_WINDOW_SQL},
f AS (SELECT account_id NOT IN (SELECT account FROM verts) AS us, receiver_id NOT IN (SELECT account FROM verts) AS ur FROM test)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE us) AS unseen_sender_rows, count(*) FILTER (WHERE ur) AS unseen_receiver_rows,
  count(*) FILTER (WHERE us AND ur) AS unseen_both_rows FROM f
"""

FRAUD_EXPOSURE_TWO_HOPS_SQL = f"""
WITH {_WINDOW_SQL},
e AS (SELECT DISTINCT account_id AS u, receiver_id AS v FROM win),
fe AS (SELECT e.* FROM e JOIN labels l ON l.account = e.u AND l.label = 1),
d AS (SELECT v, count(*) AS direct FROM fe WHERE u <> v GROUP BY v),
i AS (SELECT v, count(*) AS indirect FROM (SELECT DISTINCT fe.u AS w, e.v FROM fe JOIN e ON e.u = fe.v WHERE fe.u <> e.v) GROUP BY v)
SELECT l.account, coalesce(direct, 0)::BIGINT AS direct, coalesce(indirect, 0)::BIGINT AS indirect
FROM labels l LEFT JOIN d ON d.v = l.account LEFT JOIN i ON i.v = l.account
"""


def train_graph_embeddings(
    spark: SparkSession,
    data_dir: str,
    fraction: float = config.TRAIN_FRACTION,
    epochs: int = 20,
    batch_size: int = 1024,
    lr: float = 0.003,
    fanout=config.FANOUT,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Train the two-layer graph network on weak node labels and write a 64-value embedding per account.

    Writes the per-epoch losses, the network weights and the embeddings with
    the account-to-node map under `out_dir`.
    """
    out_dir = out_dir or run_dir(spark, "graph_embeddings")
    _, table, edge_df = _graph(spark, data_dir, fraction)
    table = table.checkpoint(eager=True)
    counts = table.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    if not counts["p"]:
        raise ValueError("no fraud-labelled vertex in the train window; the class weight is undefined")
    pos_weight = counts["n"] / counts["p"]
    sample = G.sample_neighbors(edge_df.checkpoint(eager=True), fanout, seed)
    vertices = counts["p"] + counts["n"]
    groups = max(1, min(S.MAX_GROUPS, vertices // (S.GROUP_BATCHES * batch_size)))
    rows = S.deal_groups(S.neighbourhoods(table, sample, fanout[0], pad=False), groups, seed)
    params, losses = S.train(rows, pos_weight, fanout[0], epochs, batch_size, lr, seed)
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "epoch int, loss double").write.mode(
        "overwrite").parquet(f"{out_dir}/losses")
    spark.createDataFrame(
        [(k, list(v.shape), v.ravel().astype(float).tolist()) for k, v in params.items()],
        "name string, shape array<int>, values array<double>",
    ).write.mode("overwrite").parquet(f"{out_dir}/weights")
    emb = S.embed(rows, params, fanout[0]).join(table.select("node_id", "account"), "node_id")
    emb.select("account", "node_id", "embedding").write.mode("overwrite").parquet(f"{out_dir}/embeddings")
    return spark.read.parquet(f"{out_dir}/embeddings").select("account", "embedding")
