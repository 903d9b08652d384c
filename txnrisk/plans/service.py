"""Jobs that watch the live scorer itself: its delay per micro-batch and its quality once labels are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import micros
from txnrisk.operators import metrics as M
from txnrisk.operators.ordering import running
from txnrisk.plans.live import score_message_stream
from txnrisk.plans.messages import POSITION, dedupe_messages
from txnrisk.session import run_dir
from txnrisk.sources.messages import stream_files
from txnrisk.sources.tables import SCORING_TIMES, table_path
from txnrisk.streaming.jobs import run_available


def stream_scoring_latency(
    spark: SparkSession, data_dir: str, percent: int = 95, out_dir: str | None = None
) -> DataFrame:
    """Delay between publishing and scoring per micro-batch of the scorer: mean, 95th percentile and maximum, in seconds.

    The stream lands every timing line as it comes, however late, and keeps no state.
    The figures are taken from the landed lines: a line written twice counts once,
    and the percentile is an exact one by running counts, so that no task sorts a
    whole batch after an outage.
    """
    out_dir = out_dir or run_dir(spark, "scoring_latency")
    lines = stream_files(spark, table_path(data_dir, "scoring_times"), SCORING_TIMES)
    times = spark.read.schema(SCORING_TIMES).parquet(run_available(lines, out_dir)).distinct()
    delay = micros("scored_at") - micros("published_at")
    per_delay = times.groupBy("batch_id", delay.alias("delay")).agg(
        F.count("*").alias("n"), F.min("scored_at").alias("started_at"), F.max("scored_at").alias("finished_at")
    )
    per_delay = per_delay.checkpoint()
    whole = per_delay.groupBy("batch_id").agg(
        F.sum("n").alias("scorings"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        (F.sum(F.col("delay").cast("decimal(38,0)") * F.col("n")).cast("double") / F.sum("n") / 1e6).alias("mean_delay"),
        (F.max("delay") / 1e6).alias("max_delay"),
    )
    ranked = running(per_delay.select("batch_id", "delay", "n"), order=["delay"], group=["batch_id"], sums=["n"])
    reached = ranked.join(whole.select("batch_id", "scorings"), "batch_id").filter(
        F.col("run_n") * 100 >= F.col("scorings") * percent
    )
    high = reached.groupBy("batch_id").agg((F.min("delay") / 1e6).alias("p95_delay"))
    return whole.join(high, "batch_id").select(
        "batch_id", "scorings", "started_at", "finished_at", "mean_delay", "p95_delay", "max_delay"
    )


def live_model_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precision, recall, F1 and average precision of the served model per day of live payments.

    A transaction counts once, by its first valid delivery, with the score that the
    scoring stream gave that delivery.  Labels are joined to finished scores only.
    """
    scores = score_message_stream(spark, data_dir, out_dir=out_dir)
    first = dedupe_messages(spark, data_dir).select(
        *POSITION, F.to_date("timestamp").alias("day"), (F.col("is_fraud") == 1).cast("int").alias("label")
    )
    scored = first.join(scores.select(*POSITION, F.col("fraud_probability").alias("score"), "predicted_fraud"), list(POSITION))
    return daily_performance(scored.checkpoint())


def daily_performance(scored: DataFrame) -> DataFrame:
    """One row per day of rows (day, label, score, predicted_fraud); average precision is null on days without frauds."""
    alert, fraud = F.col("predicted_fraud") == 1, F.col("label") == 1
    counts = scored.groupBy("day").agg(
        F.count("*").alias("transactions"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(alert).alias("alerts"),
        F.count_if(alert & fraud).alias("tp"),
        F.count_if(alert & ~fraud).alias("fp"),
        F.count_if(~alert & fraud).alias("fn"),
    )
    with_frauds = scored.join(F.broadcast(counts.filter("frauds > 0").select("day")), "day", "left_semi")
    area = M.average_precision(with_frauds, group=["day"]).select("day", F.col("average_precision").alias("auc_pr"))
    return (
        M.with_rates(counts)
        .join(area, "day", "left")
        .select("day", "transactions", "frauds", "alerts", "precision", "recall", "f1", "auc_pr")
    )


STREAM_SCORING_LATENCY_SQL = """
WITH t AS (SELECT DISTINCT * FROM scoring_times),
d AS (SELECT *, date_diff('microsecond', published_at, scored_at) / 1e6 AS delay FROM t)
SELECT batch_id, count(*) AS scorings, min(scored_at) AS started_at, max(scored_at) AS finished_at,
  avg(delay) AS mean_delay, quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM d GROUP BY batch_id
"""
