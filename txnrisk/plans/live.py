"""Jobs over the live topic read as a stream: landing, stream features, scoring and live views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.columns import MONEY_DECIMAL, hour_start, micros
from txnrisk.operators import trees as TR
from txnrisk.operators.embeddings import StoredEmbeddings, attach
from txnrisk.operators.features import check_features, feature_value, uses_graph
from txnrisk.plans.messages import MESSAGE_COLUMNS, POSITION, rejected_messages, valid_messages
from txnrisk.plans.registry import packed_run, resolve_run
from txnrisk.session import run_dir
from txnrisk.sources.messages import read_topic, stream_topic
from txnrisk.sources.prediction_log import write_log
from txnrisk.sources.tables import read_table, table_path
from txnrisk.streaming import jobs as SJ
from txnrisk.streaming.state import FEATURE_SCHEMA, WINDOW_US

# Message columns that the scoring stream keeps beside the features.
SCORED_FIELDS = ("published_at", "transaction_id", "receiver_id", "merchant_category", *config.BALANCES)


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic of `data_dir` as a stream from its earliest delivery."""
    return stream_topic(spark, table_path(data_dir, "payment_messages"))


def read_message_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every delivery unchanged; the checkpoint makes a restart resume after the last commit."""
    out_dir = out_dir or run_dir(spark, "landed_topic")
    data = SJ.run_available(topic_stream(spark, data_dir), out_dir)
    return spark.read.parquet(data).select("topic_partition", "topic_offset", "msg_key", "msg_value", "topic", "published_at")


def _rolling(spark, data_dir, strict, out_dir, job):
    out_dir = out_dir or run_dir(spark, job)
    valid = valid_messages(topic_stream(spark, data_dir))
    return spark.read.parquet(SJ.run_available(SJ.rolling_stream(valid, strict), out_dir))


def stream_rolling_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per account and in arrival order, count and amount of the history the consumer keeps."""
    return _rolling(spark, data_dir, False, out_dir, "stream_rolling")


def stream_rolling_features_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As stream_rolling_features, counting only history strictly before the delivery's event time."""
    out = _rolling(spark, data_dir, True, out_dir, "stream_rolling_strict")
    return out.select(*POSITION, "account_id", "timestamp", "txn_count_24h", "amount_sum_24h")


def stream_rolling_features_evicting(
    spark: SparkSession, data_dir: str, delay: str = "24 hours", out_dir: str | None = None
) -> DataFrame:
    """Rolling features with bounded state: a watermark drops late deliveries and idle accounts are evicted.

    The topic arrives one publish day at a time, as it did live, and the query resumes for
    each day: a watermark moves only between micro-batches.  A delivery is dropped if its
    event time lies more than `delay` behind the latest event time of the days before.
    """
    out_dir = out_dir or run_dir(spark, "stream_rolling_evicting")
    topic = f"{out_dir}/topic"
    messages = read_topic(spark, data_dir)
    stream = SJ.evicting_rolling_stream(valid_messages(stream_topic(spark, f"{topic}/*")), delay)
    day = F.to_date("published_at")
    # One row per day that the topic keeps.
    for row in messages.select(day.alias("day")).distinct().orderBy("day").collect():
        messages.filter(day == F.lit(row["day"])).write.mode("overwrite").parquet(f"{topic}/{row['day']}")
        data = SJ.run_available(stream, out_dir)
    return spark.read.schema(FEATURE_SCHEMA).parquet(data)


def stream_state_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 24-hour history each account holds after its last delivery."""
    out_dir = out_dir or run_dir(spark, "stream_state_snapshot")
    valid = valid_messages(topic_stream(spark, data_dir))
    snaps = spark.read.parquet(SJ.run_available(SJ.snapshot_stream(valid), out_dir))
    last = snaps.groupBy("account_id").agg(
        F.max(F.struct("last_published_at", "last_partition", "last_offset", "entries", "oldest_us", "newest_us", "amount_sum")).alias("s")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return last.select(
        "account_id",
        F.col("s.entries").alias("entries"),
        F.timestamp_add("MICROSECOND", F.col("s.oldest_us"), epoch).alias("oldest"),
        F.timestamp_add("MICROSECOND", F.col("s.newest_us"), epoch).alias("newest"),
        F.col("s.amount_sum").alias("amount_sum"),
    )


def batch_window_features(valid: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """Batch rule over deliveries: count and amount of other deliveries of the account in [t - 24 h, t).

    Deliveries are reduced to one row per (account, event time) first, so a busy
    account costs one row per distinct event time in the window.
    """
    keyed = valid.withColumn("ts_us", micros("timestamp"))
    per = keyed.groupBy("account_id", "ts_us").agg(F.count("amount").alias("n"), F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("s"))
    w = Window.partitionBy("account_id").orderBy("ts_us").rangeBetween(-window_us, -1)
    win = per.select(
        "account_id", "ts_us",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long").alias("batch_count"),
        F.coalesce(F.sum("s").over(w).cast("double"), F.lit(0.0)).alias("batch_sum"),
    )
    return keyed.join(win, ["account_id", "ts_us"])


def rolling_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose stream features differ from the batch window rule over the same deliveries."""
    stream = stream_rolling_features(spark, data_dir).select(
        *POSITION, F.col("txn_count_24h").alias("stream_count"), F.col("amount_sum_24h").alias("stream_sum")
    )
    batch = batch_window_features(valid_messages(read_topic(spark, data_dir)).select(*POSITION, "account_id", "timestamp", "amount"))
    both = batch.join(stream, list(POSITION))
    a, b = F.col("stream_sum"), F.col("batch_sum")
    differ = (F.col("stream_count") != F.col("batch_count")) | (F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    return both.filter(differ).select(
        *POSITION, "account_id", "timestamp", "stream_count", "batch_count", "stream_sum", "batch_sum"
    )


SCORE_COLUMNS = [*POSITION, "transaction_id", "account_id", "txn_count_24h", "amount_sum_24h", "fraud_probability", "predicted_fraud"]


def batch_scorer(spark: SparkSession, data_dir: str, run_id: str | None, threshold: float, registry: str | None = None):
    """A function that scores deliveries with stream features by a registered run; the model loads once here.

    It takes one micro-batch as an ordinary table and looks up the embeddings of its accounts only.
    """
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [0, 1]")
    packed = packed_run(spark, data_dir, resolve_run(spark, data_dir, run_id, registry=registry))
    prob = TR.probability_udf([packed], feature_value)[0]
    cats = {f"merchant_category_{c}": feature_value(f"merchant_category_{c}") for c in config.SERVED_CATEGORIES}

    stored = StoredEmbeddings(spark, read_table(spark, data_dir, "account_embeddings")) if uses_graph(packed.features) else None

    def score(rows: DataFrame) -> DataFrame:
        if stored:
            rows = stored.attach(rows)
        return rows.withColumns(cats).withColumn("fraud_probability", prob).withColumn(
            "predicted_fraud", (F.col("fraud_probability") >= F.lit(threshold)).cast("int")
        )

    return score


def score_message_stream(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    threshold: float = config.DECISION_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate, keep 24-hour state, score and log every delivery; rejects go to their own sink."""
    out_dir = out_dir or run_dir(spark, "score_stream")
    rejects = rejected_messages(topic_stream(spark, data_dir))
    SJ.run_available(rejects, f"{out_dir}/rejects")
    score = batch_scorer(spark, data_dir, run_id, threshold)
    valid = valid_messages(topic_stream(spark, data_dir))
    features = SJ.rolling_stream(
        valid.select("account_id", *POSITION, "timestamp", "amount", *SCORED_FIELDS), carry=SCORED_FIELDS
    )
    log_cols = [
        "transaction_id", F.col("published_at").alias("scored_at"), *config.NUMERIC_FEATURES,
        *[f"merchant_category_{c}" for c in config.SERVED_CATEGORIES], "fraud_probability",
        F.col("predicted_fraud").alias("is_fraud"),
    ]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = score(batch).persist()
        # Each micro-batch lands under its own id, so a replayed batch overwrites itself.
        batch.select(*SCORE_COLUMNS, "timestamp", "amount").write.mode("overwrite").parquet(f"{out_dir}/scores/batch={batch_id}")
        write_log(batch.select(*log_cols), f"{out_dir}/prediction_log/batch={batch_id}")
        batch.unpersist()

    SJ.run_available_batches(features, f"{out_dir}/scores_query", sink)
    return spark.read.parquet(f"{out_dir}/scores").select(*SCORE_COLUMNS)


def _hour(col: str = "timestamp"):
    return hour_start(col).alias("window_start")


def stream_alert_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly event-time windows of the scored stream: deliveries, alerts, alert amount and accounts."""
    out_dir = out_dir or run_dir(spark, "score_stream")
    score_message_stream(spark, data_dir, out_dir=out_dir)
    scored = spark.read.parquet(f"{out_dir}/scores")
    alert = F.col("predicted_fraud") == 1
    return scored.groupBy(_hour()).agg(
        F.count("*").alias("deliveries"),
        F.count_if(alert).alias("alerts"),
        F.coalesce(F.sum(F.when(alert, F.col("amount").cast(MONEY_DECIMAL))).cast("double"), F.lit(0.0)).alias("alert_amount"),
        F.count_distinct("account_id").alias("distinct_accounts"),
    )


def _landed_valid(spark, data_dir):
    landed = read_message_stream(spark, data_dir)
    return valid_messages(landed)


def stream_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly live volume per category: deliveries, distinct transactions, fraud and amount once per transaction."""
    valid = _landed_valid(spark, data_dir)
    per_tx = valid.groupBy(_hour(), "merchant_category", "transaction_id").agg(
        F.count("*").alias("n"), F.max("is_fraud").alias("f"), F.first(F.col("amount").cast(MONEY_DECIMAL)).alias("a")
    )
    return per_tx.groupBy("window_start", "merchant_category").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count("*").alias("transactions"),
        F.count_if(F.col("f") == 1).alias("fraud"),
        F.sum("a").cast("double").alias("amount"),
    )


def distinct_senders_per_hour_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Exact deliveries and HyperLogLog++ distinct senders per event hour, as a streaming aggregation."""
    out_dir = out_dir or run_dir(spark, "senders_per_hour")
    valid = valid_messages(topic_stream(spark, data_dir))
    agg = valid.groupBy(_hour()).agg(
        F.count("*").alias("deliveries"), F.approx_count_distinct("account_id", rsd).alias("senders")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: every batch carries the whole current result.
        batch.write.mode("overwrite").parquet(f"{out_dir}/data")

    SJ.run_available_batches(agg, out_dir, sink, mode="complete")
    return spark.read.parquet(f"{out_dir}/data")


def heavy_sender_accounts_approx(spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Accounts sending at least `share` of all valid deliveries, with their counts and the total.

    Counts are exact (a grouped count that combines map-side and spills), which
    meets the stated error bound with no error at all.
    """
    valid = _landed_valid(spark, data_dir)
    per = valid.groupBy("account_id").agg(F.count("*").alias("estimate")).checkpoint(eager=True)
    total = per.agg(F.sum("estimate")).first()[0] or 0
    return per.filter(F.col("estimate") >= F.lit(share * total)).select(
        "account_id", "estimate", F.lit(total).cast("long").alias("total")
    )


def align_features(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Each valid delivery's scoring inputs in the run's sorted feature order; embeddings only if the trees use them."""
    run_id = resolve_run(spark, data_dir, run_id)
    packed = packed_run(spark, data_dir, run_id)
    names = sorted(packed.features)
    check_features(names)
    feats = stream_rolling_features(spark, data_dir).select(*POSITION, "txn_count_24h", "amount_sum_24h")
    rows = valid_messages(read_topic(spark, data_dir)).select(*MESSAGE_COLUMNS).join(feats, list(POSITION))
    if uses_graph(names):
        rows = attach(rows, read_table(spark, data_dir, "account_embeddings"))
    return rows.select(
        *POSITION,
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("feature_names"),
        F.array(*[feature_value(n) for n in names]).cast("array<double>").alias("values"),
    )
