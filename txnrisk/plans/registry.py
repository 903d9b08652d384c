"""Jobs over the run registry and the registered boosted-tree ensembles.

The registry (`model_runs`) holds one row per training run; `booster_trees`
holds the node table of every registered run.  Scoring turns a run's trees into
column expressions and applies them to featured records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.operators import payments as pay
from txnrisk.operators.rolling import rolling_features as add_rolling
from txnrisk.session import run_dir, shared_dir
from txnrisk.sources.tables import read_table
from txnrisk.plans.history import stored_records

DECIMAL = "decimal(38,6)"


def feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total split gain and split count per (run, feature), ranked by gain; written as CSV."""
    trees = read_table(spark, data_dir, "booster_trees").filter(F.col("feature").isNotNull())
    per = trees.groupBy("run_id", "feature").agg(
        F.sum(F.col("gain").cast(DECIMAL)).cast("double").alias("total_gain"), F.count("*").alias("splits")
    )
    ranked = per.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("total_gain").desc(), F.col("feature"))).cast("int"),
    )
    out_dir = out_dir or run_dir(spark, "feature_importance")
    ranked.write.mode("overwrite").partitionBy("run_id").option("header", True).csv(out_dir)
    back = spark.read.schema("feature string, total_gain double, splits bigint, rank int, run_id string").option(
        "header", True
    ).csv(out_dir)
    return back.select("run_id", "feature", "total_gain", "splits", "rank")


def _node_depths(trees: DataFrame) -> DataFrame:
    """(run_id, tree_id, node_id, depth) by walking children from each root; one join per level."""
    edges = trees.select(
        "run_id", "tree_id", F.col("node_id").alias("parent"),
        F.explode(F.array_distinct(F.array("yes_node", "no_node", "missing_node"))).alias("node_id"),
    ).filter(F.col("node_id").isNotNull())
    level = trees.filter(F.col("node_id") == 0).select("run_id", "tree_id", "node_id", F.lit(0).alias("depth"))
    levels = [level]
    depth = 0
    while True:
        depth += 1
        nxt = (
            level.select("run_id", "tree_id", F.col("node_id").alias("parent"))
            .join(edges, ["run_id", "tree_id", "parent"])
            .select("run_id", "tree_id", "node_id", F.lit(depth).alias("depth"))
            .distinct()
        )
        # In a damaged dump a node may lead back to an earlier one.
        for seen in levels:
            nxt = nxt.join(seen, ["run_id", "tree_id", "node_id"], "left_anti")
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def tree_ensemble_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees, split nodes, leaves, depth reached and features used per run, checked against the registry."""
    trees = read_table(spark, data_dir, "booster_trees")
    shape = trees.groupBy("run_id").agg(
        F.count_distinct("tree_id").alias("trees"),
        F.count_if(F.col("feature").isNotNull()).alias("split_nodes"),
        F.count_if(F.col("feature").isNull()).alias("leaves"),
        F.count_distinct("feature").alias("features_used"),
    )
    depth = _node_depths(trees).groupBy("run_id").agg(F.max("depth").cast("int").alias("max_depth_reached"))
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "n_trees").distinct()
    # The registry holds one row per training run, so it is broadcast.
    out = shape.join(depth, "run_id", "left").join(F.broadcast(runs), "run_id", "left")
    return out.select(
        "run_id",
        "trees",
        "split_nodes",
        "leaves",
        F.coalesce("max_depth_reached", F.lit(0)).alias("max_depth_reached"),
        "features_used",
        F.coalesce(F.col("trees") == F.col("n_trees"), F.lit(False)).alias("n_trees_matches"),
    )


def streaming_scoring_rows(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Streaming-side records with ids and rolling features taken over all valid records."""
    records = pay.with_transaction_id(stored_records(spark, data_dir))
    featured = add_rolling(records)
    return pay.split_history(featured, fraction).filter(F.col("split") == "streaming")


def test_rows(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Historical records after the train cut, with rolling features over historical records."""
    records = pay.with_transaction_id(stored_records(spark, data_dir))
    hist = pay.split_history(records, fraction).filter(F.col("split") == "historical").drop("split")
    featured = add_rolling(hist)
    return pay.split_train_test(featured, fraction).filter(F.col("split") == "test")


BASELINE_COLUMNS = [
    "seq",
    *config.NUMERIC_FEATURES,
    *[f"merchant_category_{c}" for c in config.SERVED_CATEGORIES],
]


FEATURE_IMPORTANCE_SQL = """
WITH p AS (SELECT run_id, feature, sum(gain::DECIMAL(38,6))::DOUBLE AS total_gain, count(*) AS splits
           FROM booster_trees WHERE feature IS NOT NULL GROUP BY run_id, feature)
SELECT run_id, feature, total_gain, splits,
  (row_number() OVER (PARTITION BY run_id ORDER BY total_gain DESC, feature))::INT AS rank FROM p
"""

TREE_ENSEMBLE_PROFILE_SQL = """
WITH RECURSIVE walk(run_id, tree_id, node_id, depth) AS (
  SELECT run_id, tree_id, node_id, 0 FROM booster_trees WHERE node_id = 0
  UNION
  SELECT b.run_id, b.tree_id, c.child, w.depth + 1
  FROM walk w JOIN booster_trees b ON b.run_id = w.run_id AND b.tree_id = w.tree_id AND b.node_id = w.node_id
  CROSS JOIN LATERAL (SELECT unnest([b.yes_node, b.no_node, b.missing_node]) AS child) c
  WHERE c.child IS NOT NULL),
d AS (SELECT run_id, max(depth)::INT AS max_depth_reached FROM walk GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT tree_id) AS trees, count(*) FILTER (WHERE feature IS NOT NULL) AS split_nodes,
        count(*) FILTER (WHERE feature IS NULL) AS leaves, count(DISTINCT feature) AS features_used
      FROM booster_trees GROUP BY run_id),
r AS (SELECT DISTINCT run_id, n_trees FROM model_runs)
SELECT s.run_id, trees, split_nodes, leaves, max_depth_reached, features_used,
  coalesce(trees = r.n_trees, false) AS n_trees_matches
FROM s JOIN d USING (run_id) LEFT JOIN r USING (run_id)
"""
