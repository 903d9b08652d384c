"""Monitoring of the scorer's prediction log: volumes, re-decisions, replays and score quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.columns import hour_start, ratio
from txnrisk.operators import drift as D
from txnrisk.session import run_dir
from txnrisk.sources.prediction_log import read_log
from txnrisk.sources.tables import read_table, table_path

LOG_COLUMNS = [
    "transaction_id",
    "scored_at",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "txn_count_24h",
    "amount_sum_24h",
    "merchant_category_CASH_IN",
    "merchant_category_CASH_OUT",
    "merchant_category_DEBIT",
    "merchant_category_PAYMENT",
    "merchant_category_TRANSFER",
]


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "prediction_log"))


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with fraud_probability renamed prediction; fails on a missing or empty log."""
    log = prediction_log(spark, data_dir)
    return log.select(*LOG_COLUMNS, F.col("fraud_probability").alias("prediction"), "is_fraud")


def alert_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows, alerts, alert share, mean probability and distinct transactions per hour."""
    log = prediction_log(spark, data_dir)
    agg = log.groupBy(hour_start("scored_at").alias("hour")).agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("is_fraud") == 1).alias("alerts"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
    )
    return agg.select(
        "hour",
        "scored",
        "alerts",
        ratio(F.col("alerts"), F.col("scored")).alias("alert_share"),
        "mean_probability",
        "distinct_transactions",
    )


def redecide_logged_scores(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = config.SWEEP_THRESHOLDS
) -> DataFrame:
    """Alerts and changed decisions if the logged probabilities were cut at other thresholds."""
    log = prediction_log(spark, data_dir)
    aggs = [F.count("*").alias("rows")]
    for i, t in enumerate(thresholds):
        alert = F.col("fraud_probability") >= F.lit(float(t))
        aggs.append(F.count_if(alert).alias(f"a{i}"))
        aggs.append(F.count_if(alert != (F.col("is_fraud") == 1)).alias(f"c{i}"))
    wide = log.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(t)).alias("threshold"), F.col(f"a{i}").alias("alerts"), F.col(f"c{i}").alias("changed"))
                for i, t in enumerate(thresholds)
            ]
        )
    ).alias("r")
    return wide.select("rows", rows).select(
        "r.threshold",
        "rows",
        "r.alerts",
        ratio(F.col("r.alerts"), F.col("rows")).alias("alert_share"),
        "r.changed",
    )


def replayed_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions logged more than once, whether their entries agree and how many are exact repeats."""
    log = prediction_log(spark, data_dir)
    # Whole-row groups first: grouping treats nulls as equal, so this counts distinct rows exactly.
    rows = log.groupBy(*log.columns).agg(F.count("*").alias("n"))
    per = rows.groupBy("transaction_id").agg(
        F.sum("n").cast("long").alias("entries"),
        F.count("*").alias("distinct_rows"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
        F.count_distinct("fraud_probability", "is_fraud").alias("scores"),
    )
    return per.filter(F.col("entries") > 1).select(
        "transaction_id",
        "entries",
        "first_scored_at",
        "last_scored_at",
        (F.col("scores") == 1).alias("same_score"),
        (F.col("entries") - F.col("distinct_rows")).alias("exact_repeats"),
    )


QUANTILE_LEVELS = (0.5, 0.9, 0.99, 0.999)


def approx_probability_quantiles(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = QUANTILE_LEVELS, rank_error: float = 0.001
) -> DataFrame:
    """Daily fraud-probability quantiles from mergeable sketches, rank error within `rank_error` × rows."""
    log = prediction_log(spark, data_dir)
    # percentile_approx guarantees a rank error of at most rows / accuracy.
    accuracy = int(10 / rank_error)
    per_day = log.groupBy(F.to_date("scored_at").alias("day")).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("fraud_probability", [float(q) for q in levels], accuracy).alias("values"),
    )
    lv = F.array(*[F.lit(float(q)) for q in levels])
    return per_day.select("day", "rows", F.arrays_zip(lv.alias("level"), F.col("values").alias("value")).alias("z")).select(
        "day", F.explode("z").alias("p"), "rows"
    ).select("day", F.col("p.level").alias("level"), "rows", F.col("p.value").alias("value"))


ALERT_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', scored_at) AS hour, count(*) AS scored, count(*) FILTER (WHERE is_fraud = 1) AS alerts,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS alert_share, avg(fraud_probability) AS mean_probability,
  count(DISTINCT transaction_id) AS distinct_transactions
FROM prediction_log GROUP BY 1
"""

REDECIDE_LOGGED_SCORES_SQL = """
WITH t AS (SELECT unnest([0.5, 0.7, 0.8, 0.9, 0.95]::DOUBLE[]) AS threshold)
SELECT threshold, count(*) AS rows, count(*) FILTER (WHERE fraud_probability >= threshold) AS alerts,
  (count(*) FILTER (WHERE fraud_probability >= threshold))::DOUBLE / count(*) AS alert_share,
  count(*) FILTER (WHERE (fraud_probability >= threshold) <> (is_fraud = 1)) AS changed
FROM t, prediction_log GROUP BY threshold
"""

REPLAYED_LOG_ENTRIES_SQL = """
WITH d AS (SELECT transaction_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY 1)
SELECT transaction_id, count(*) AS entries, min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at,
  count(DISTINCT (fraud_probability, is_fraud)) = 1 AS same_score, count(*) - any_value(distinct_rows) AS exact_repeats
FROM prediction_log JOIN d USING (transaction_id) GROUP BY transaction_id HAVING count(*) > 1
"""

READ_PREDICTION_LOG_SQL = """
SELECT transaction_id, scored_at, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, txn_count_24h,
  amount_sum_24h, merchant_category_CASH_IN, merchant_category_CASH_OUT, merchant_category_DEBIT,
  merchant_category_PAYMENT, merchant_category_TRANSFER, fraud_probability AS prediction, is_fraud
FROM prediction_log
"""


def _drift_inputs(spark: SparkSession, data_dir: str):
    baseline = read_table(spark, data_dir, "drift_reference")
    current = prediction_log(spark, data_dir).withColumnRenamed("fraud_probability", "prediction")
    return baseline, current


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasserstein-1 (raw and normalized), KS statistic and its asymptotic p per numeric column."""
    baseline, current = _drift_inputs(spark, data_dir)
    cols = D.compared_columns(baseline, current)
    counts = D.value_counts(baseline, current, cols).checkpoint(eager=True)
    kinds = D.column_kinds(baseline, cols)
    return D.numeric_stats(counts, kinds).select("column_name", "wasserstein", "wasserstein_norm", "ks", "ks_p")


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance, two-proportion z p and chi-squared p per categorical column."""
    baseline, current = _drift_inputs(spark, data_dir)
    cols = D.compared_columns(baseline, current)
    counts = D.value_counts(baseline, current, cols).checkpoint(eager=True)
    kinds = D.column_kinds(baseline, cols)
    return D.categorical_stats(counts, kinds).select("column_name", "values", "js", "z_p", "chi_p")


def monitor_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-column drift verdicts of the log against the baseline, and whether the data set drifted; written out."""
    baseline, current = _drift_inputs(spark, data_dir)
    report = D.drift_report(baseline, current).select(
        "column_name", "method", "score", "drifted", "drifted_share", "dataset_drift"
    )
    out_dir = out_dir or run_dir(spark, "drift_report")
    report.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def daily_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift report of each calendar day of the log against the whole baseline."""
    baseline, current = _drift_inputs(spark, data_dir)
    day = F.to_date("scored_at").cast("string")
    report = D.drift_report(baseline, current, grp=day)
    return report.select(
        F.col("grp").cast("date").alias("day"), "column_name", "method", "score", "drifted", "dataset_drift"
    )


def approx_numeric_drift(spark: SparkSession, data_dir: str, cut: float = 0.1) -> DataFrame:
    """Normalized Wasserstein drift per numeric column from bounded summaries, for logs too large to sort."""
    baseline, current = _drift_inputs(spark, data_dir)
    cols = D.compared_columns(baseline, current)
    numeric = [r["column_name"] for r in D.column_kinds(baseline, cols).filter("numeric").select("column_name").collect()]
    rows = D.approx_wasserstein(baseline, current, [c for c in cols if c in numeric])
    out = spark.createDataFrame(rows, "column_name string, score double")
    return out.withColumn("drifted", F.col("score") >= F.lit(cut))


def score_drift_by_category(
    spark: SparkSession, data_dir: str, large_baseline: int = 1000, distance_cut: float = 0.1, p_cut: float = 0.05
) -> DataFrame:
    """Drift of the fraud probability per merchant category and log day against the baseline of the same category.

    A category with over `large_baseline` baseline rows has drifted at a normalized
    Wasserstein distance of `distance_cut` or more, a smaller one at a KS p below
    `p_cut`.  Without baseline rows, the statistics and the verdict are null.
    """
    baseline, current = _drift_inputs(spark, data_dir)
    prefix = "merchant_category_"
    flags = [c for c in current.columns if c.startswith(prefix)]
    names = [c.removeprefix(prefix) for c in flags] + ["unseen"]

    def by_category(df: DataFrame, *keep: str) -> DataFrame:
        """One column per category with the probability of the rows that belong to it."""
        held = [F.coalesce(F.col(c) == 1.0, F.lit(False)) for c in flags]
        none = ~reduce(lambda a, b: a | b, held)
        return df.select(*keep, *(F.when(h, F.col("prediction")).alias(n) for h, n in zip([*held, none], names)))

    base, log = by_category(baseline), by_category(current, "scored_at")
    day = F.to_date("scored_at").cast("string")
    counts = D.value_counts(base, log, names, day).checkpoint()
    rows = counts.groupBy("grp", "column_name").agg(F.sum("nb").alias("baseline_rows"), F.sum("nc").alias("current_rows"))
    # One row per day and category.
    rows = rows.filter("current_rows > 0").checkpoint()
    compared = counts.join(F.broadcast(rows.filter("baseline_rows > 0")), ["grp", "column_name"], "left_semi")
    kinds = D.column_kinds(base, names).withColumn("numeric", F.lit(True))
    stats = D.numeric_stats(compared, kinds).drop("wasserstein")
    large = F.col("baseline_rows") > large_baseline
    drifted = F.when(large, F.col("wasserstein_norm") >= distance_cut).otherwise(F.col("ks_p") < p_cut)
    return rows.join(stats, ["grp", "column_name"], "left").select(
        F.col("grp").cast("date").alias("day"),
        F.col("column_name").alias("category"),
        "baseline_rows",
        "current_rows",
        "wasserstein_norm",
        "ks",
        "ks_p",
        drifted.alias("drifted"),
    )


def graph_embedding_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each account's embedding moved between two graph trainings; a summary is written beside the rows.

    Positions are compared as they are, since models read single positions.  An
    account that a training lacks counts there as zeros, as it does in scoring.
    """
    earlier, later = (
        read_table(spark, data_dir, name).select("account_id", F.col("embedding").cast("array<double>").alias(side))
        for name, side in (("earlier_embeddings", "a"), ("account_embeddings", "b"))
    )
    both = earlier.join(later, "account_id", "full_outer")

    def zeros(other: str) -> Column:
        return F.transform(other, lambda x: F.lit(0.0))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    filled = both.select(
        "account_id",
        F.col("a").isNotNull().alias("in_earlier"),
        F.col("b").isNotNull().alias("in_later"),
        F.coalesce("a", zeros("b")).alias("a"),
        F.coalesce("b", zeros("a")).alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    step = F.zip_with("a", "b", lambda x, y: x - y)
    lengths = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    drift = filled.select(
        "account_id",
        "in_earlier",
        "in_later",
        F.sqrt(dot(step, step)).alias("distance"),
        F.try_divide(dot(a, b), lengths).alias("cosine_similarity"),
    )
    out_dir = out_dir or run_dir(spark, "embedding_drift")
    drift.write.mode("overwrite").parquet(f"{out_dir}/accounts")
    drift = spark.read.parquet(f"{out_dir}/accounts")
    embedding_drift_summary(drift).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return drift


def embedding_drift_summary(drift: DataFrame) -> DataFrame:
    """One row: the mean distance, and how many accounts were kept, added and lost."""
    return drift.agg(
        F.avg("distance").alias("mean_distance"),
        F.count_if(F.col("in_earlier") & F.col("in_later")).alias("kept"),
        F.count_if(~F.col("in_earlier")).alias("added"),
        F.count_if(~F.col("in_later")).alias("lost"),
    )


GRAPH_EMBEDDING_DRIFT_SQL = """
WITH v AS (
  SELECT account_id, a.embedding IS NOT NULL AS in_earlier, b.embedding IS NOT NULL AS in_later,
    coalesce(a.embedding::DOUBLE[], list_transform(range(64), lambda x: 0.0::DOUBLE)) AS a,
    coalesce(b.embedding::DOUBLE[], list_transform(range(64), lambda x: 0.0::DOUBLE)) AS b
  FROM earlier_embeddings a FULL JOIN account_embeddings b USING (account_id)),
n AS (SELECT *, sqrt(list_inner_product(a, a)) * sqrt(list_inner_product(b, b)) AS lengths FROM v)
SELECT account_id, in_earlier, in_later, list_distance(a, b) AS distance,
  CASE WHEN lengths > 0 THEN list_inner_product(a, b) / lengths END AS cosine_similarity
FROM n
"""
