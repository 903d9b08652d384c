"""Evaluation of the scored hold-out: confusion counts, rates, PR curve, average precision and sweep.

The hold-out is the drift baseline table: `prediction` is the model's
probability and `target` the true label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.operators import metrics as M
from txnrisk.session import run_dir
from txnrisk.sources.tables import read_table


def scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = read_table(spark, data_dir, "drift_reference").select(
        F.col("prediction").alias("score"), F.col("target").alias("label")
    )
    M.require_scores(scored)
    return scored


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = config.DECISION_THRESHOLD) -> DataFrame:
    """tn, fp, fn and tp of the hold-out at `threshold`."""
    return M.confusion(scored_holdout(spark, data_dir), threshold).select("threshold", "tn", "fp", "fn", "tp")


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = config.DECISION_THRESHOLD) -> DataFrame:
    """Precision, recall and F1 of the hold-out at `threshold`."""
    counts = M.confusion(scored_holdout(spark, data_dir), threshold)
    return M.with_rates(counts).select("threshold", "precision", "recall", "f1")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the hold-out (reported as AUC-PR)."""
    ap = M.average_precision(scored_holdout(spark, data_dir))
    M.require_positives(ap)
    return ap.select("rows", "positives", "average_precision")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at each distinct score, plus the end point (null threshold, precision 1, recall 0)."""
    pts = M.pr_points(scored_holdout(spark, data_dir))
    first = pts.select("positives").limit(1).collect()
    if not first or first[0]["positives"] == 0:
        raise ValueError("a PR curve needs at least one positive row")
    curve = pts.select(
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("positives")).alias("recall"),
    )
    end = curve.sparkSession.createDataFrame(
        [(None, 0, 0, 1.0, 0.0)], "threshold double, tp bigint, fp bigint, precision double, recall double"
    )
    return curve.unionByName(end)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = config.SWEEP_THRESHOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Precision, recall, F1 per threshold and the overall AUC-PR; written as CSV."""
    scored = scored_holdout(spark, data_dir)
    ap = M.average_precision(scored)
    M.require_positives(ap)
    auc = ap.first()["average_precision"]
    sweep = M.with_rates(M.sweep_counts(scored, thresholds)).select(
        "threshold", "precision", "recall", "f1", F.lit(auc).alias("auc_pr")
    )
    out_dir = out_dir or run_dir(spark, "threshold_sweep")
    sweep.coalesce(1).write.mode("overwrite").option("header", True).csv(out_dir)
    return spark.read.schema(sweep.schema).option("header", True).csv(out_dir)


_HOLDOUT = "WITH s AS (SELECT prediction AS score, CASE WHEN target = 1 THEN 1 ELSE 0 END AS pos FROM drift_reference)"

CONFUSION_MATRIX_SQL = f"""
{_HOLDOUT}
SELECT 0.95::DOUBLE AS threshold,
  count(*) FILTER (WHERE score < 0.95 AND pos = 0) AS tn, count(*) FILTER (WHERE score >= 0.95 AND pos = 0) AS fp,
  count(*) FILTER (WHERE score < 0.95 AND pos = 1) AS fn, count(*) FILTER (WHERE score >= 0.95 AND pos = 1) AS tp
FROM s
"""

CLASSIFICATION_METRICS_SQL = f"""
{_HOLDOUT},
c AS (SELECT count(*) FILTER (WHERE score >= 0.95 AND pos = 0) AS fp, count(*) FILTER (WHERE score < 0.95 AND pos = 1) AS fn,
        count(*) FILTER (WHERE score >= 0.95 AND pos = 1) AS tp FROM s),
r AS (SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM c)
SELECT 0.95::DOUBLE AS threshold, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""

_PR_POINTS = f"""
{_HOLDOUT},
d AS (SELECT score, sum(pos) AS p, count(*) - sum(pos) AS n FROM s GROUP BY score),
c AS (SELECT score, p, sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp,
        (SELECT sum(pos) FROM s) AS positives FROM d)
"""

AVERAGE_PRECISION_SQL = f"""
{_PR_POINTS}
SELECT (SELECT count(*) FROM s) AS rows, (SELECT sum(pos) FROM s)::BIGINT AS positives,
  sum(p::DOUBLE / positives * (tp::DOUBLE / (tp + fp))) AS average_precision FROM c
"""

PR_CURVE_SQL = f"""
{_PR_POINTS}
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision,
  tp::DOUBLE / positives AS recall FROM c
UNION ALL SELECT NULL, 0, 0, 1.0, 0.0
"""

THRESHOLD_SWEEP_SQL = f"""
{_PR_POINTS},
ap AS (SELECT sum(p::DOUBLE / positives * (tp::DOUBLE / (tp + fp))) AS auc_pr FROM c),
t AS (SELECT unnest([0.5, 0.7, 0.8, 0.9, 0.95]::DOUBLE[]) AS threshold),
k AS (SELECT threshold, count(*) FILTER (WHERE score >= threshold AND pos = 0) AS fp,
        count(*) FILTER (WHERE score < threshold AND pos = 1) AS fn,
        count(*) FILTER (WHERE score >= threshold AND pos = 1) AS tp FROM t, s GROUP BY threshold),
r AS (SELECT threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM k)
SELECT threshold, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, auc_pr
FROM r, ap
"""
