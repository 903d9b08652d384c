"""Jobs over live payment messages: validation, rejects, de-duplication, lateness and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.columns import micros
from txnrisk.functions.messages import REQUIRED_FIELDS, accepted, rejected, validate
from txnrisk.operators.embeddings import attach
from txnrisk.operators.ordering import running
from txnrisk.plans.registry import streaming_scoring_rows
from txnrisk.session import run_dir
from txnrisk.sources.messages import read_topic
from txnrisk.sources.tables import read_table

POSITION = ("topic_partition", "topic_offset")
MESSAGE_COLUMNS = [*POSITION, *REQUIRED_FIELDS]


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid deliveries with coerced fields, repeats kept; also works on a stream."""
    return accepted(validate(messages)).select(*MESSAGE_COLUMNS, "published_at")


def rejected_messages(messages: DataFrame) -> DataFrame:
    return rejected(validate(messages)).select(*POSITION, "reason", "field")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid delivery with its eleven fields coerced to their types."""
    return valid_messages(read_topic(spark, data_dir)).select(*MESSAGE_COLUMNS)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected delivery with the reason and the first offending field."""
    return rejected_messages(read_topic(spark, data_dir))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid message per transaction id, from its first delivery, with the delivery count."""
    valid = valid_messages(read_topic(spark, data_dir))
    first = F.min(F.struct("published_at", *POSITION, *[c for c in REQUIRED_FIELDS if c != "transaction_id"]))
    per = valid.groupBy("transaction_id").agg(first.alias("m"), F.count("*").alias("deliveries"))
    return per.select(*[F.col(f"m.{c}").alias(c) for c in POSITION], "transaction_id",
                      *[F.col(f"m.{c}").alias(c) for c in REQUIRED_FIELDS if c != "transaction_id"], "deliveries")


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries whose event time is behind the latest earlier one of their partition."""
    valid = valid_messages(read_topic(spark, data_dir)).select(*POSITION, "transaction_id", "timestamp")
    valid = valid.withColumn("ts_us", micros("timestamp"))
    scanned = running(valid, order=["topic_offset"], group=["topic_partition"], maxes=["ts_us"], exclusive=True)
    late = scanned.filter(F.col("run_ts_us") > F.col("ts_us"))
    return late.select(
        *POSITION,
        "transaction_id",
        "timestamp",
        F.timestamp_add("MICROSECOND", F.col("run_ts_us") - F.col("ts_us"), F.col("timestamp")).alias("max_earlier_timestamp"),
        ((F.col("run_ts_us") - F.col("ts_us")) / F.lit(3_600_000_000.0)).alias("late_hours"),
    )


def message_values(records: DataFrame) -> DataFrame:
    """(msg_key, msg_value) of canonical records: account-keyed UTF-8 JSON as the publisher sends it."""
    body = F.struct(
        "transaction_id",
        "account_id",
        F.col("receiver_id"),
        "amount",
        "merchant_category",
        F.substring(F.replace(F.col("timestamp").cast("string"), F.lit(" "), F.lit("T")), 1, 19).alias("timestamp"),
        (F.col("is_fraud") == 1).alias("is_fraud"),
        *config.BALANCES,
    )
    return records.withColumns(
        {"msg_key": F.encode("account_id", "UTF-8"), "msg_value": F.encode(F.to_json(body), "UTF-8")}
    )


def published_messages(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Streaming records as messages, with each record's position within its key by (time, seq)."""
    records = streaming_scoring_rows(spark, data_dir, fraction)
    msgs = message_values(records).withColumn("one", F.lit(1))
    ranked = running(msgs, order=["step", "seq"], group=["account_id"], sums=["one"])
    return ranked.withColumn("key_position", (F.col("run_one") - 1).cast("long"))


def publish_transaction_messages(
    spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION, out_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write account-keyed messages to a message folder, in time order within each key.

    The topic has as many partitions as the session shuffles to, unless `partitions` says otherwise.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    msgs = published_messages(spark, data_dir, fraction)
    out_dir = out_dir or run_dir(spark, "published_messages")
    # All messages of one key go to one topic partition, ordered by their key position.
    keyed = msgs.withColumn("topic_partition", F.pmod(F.xxhash64("account_id"), F.lit(partitions)).cast("int"))
    (
        keyed.select("topic_partition", "seq", "msg_key", "msg_value", "key_position", "step")
        .repartition("topic_partition")
        .sortWithinPartitions("topic_partition", "step", "seq")
        .drop("step")
        .write.mode("overwrite")
        .partitionBy("topic_partition")
        .parquet(out_dir)
    )
    return spark.read.parquet(out_dir).select("seq", "msg_key", "msg_value", "key_position")


def message_roundtrip_check(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Publish the streaming split, parse it back and count records that do not survive unchanged."""
    records = streaming_scoring_rows(spark, data_dir, fraction).checkpoint(eager=True)
    msgs = message_values(records).select(
        F.lit(0).alias("topic_partition"), F.col("seq").alias("topic_offset"), "msg_key", "msg_value"
    )
    checked = validate(msgs).checkpoint(eager=True)
    parsed = accepted(checked)
    per_tx = parsed.groupBy("transaction_id").agg(
        F.count("*").alias("n"), F.first(F.struct(*[c for c in REQUIRED_FIELDS if c != "transaction_id"])).alias("m")
    )
    joined = records.join(per_tx, "transaction_id", "left")
    same = F.col("n") == 1
    for c in REQUIRED_FIELDS:
        if c != "transaction_id":
            same = same & F.col(f"m.{c}").eqNullSafe(F.col(c))
    mism = joined.agg(F.count("*").alias("records"), F.count_if(~F.coalesce(same, F.lit(False))).alias("mismatched"))
    totals = checked.agg(
        F.count("*").alias("messages"), F.count_if(F.col("reason").isNull()).alias("parsed"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).first()
    return mism.select(
        "records",
        F.lit(totals["messages"]).cast("long").alias("messages"),
        F.lit(totals["parsed"]).cast("long").alias("parsed"),
        F.lit(totals["rejected"]).cast("long").alias("rejected"),
        "mismatched",
    )


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and receiver embeddings and in-graph flags for every valid delivery."""
    valid = valid_messages(read_topic(spark, data_dir)).select(*POSITION, "account_id", "receiver_id")
    out = attach(valid, read_table(spark, data_dir, "account_embeddings"))
    return out.select(*POSITION, "account_id", "receiver_id", "sender_in_graph", "receiver_in_graph", "sender_emb", "receiver_emb")
