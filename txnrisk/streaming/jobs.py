"""Streaming queries over the topic: landing, per-account features, scoring and hourly views.

Every query is checkpointed, so a stop and restart resumes at the committed
offsets and state; ``run_available`` drives a query over everything that is
in the source now (``availableNow``) and returns where its sink wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnrisk.functions.columns import micros
from txnrisk.streaming.state import FEATURE_SCHEMA, SNAPSHOT_SCHEMA, WINDOW_US, AccountFeatures, AccountSnapshots

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Keyed map state needs this store; it also keeps state outside the executors' heap.
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start a query on the state store that the jobs need; the session's own setting stays."""
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        return writer.start(path)
    finally:
        spark.conf.set(STORE_SETTING, before)


def run_available(stream: DataFrame, out_dir: str, fmt: str = "parquet", mode: str = "append") -> str:
    """Run `stream` over all available input into `out_dir/data` with a checkpoint beside it."""
    data = f"{out_dir}/data"
    writer = stream.writeStream.format(fmt).option("checkpointLocation", f"{out_dir}/checkpoint").outputMode(mode)
    _start(stream.sparkSession, writer.trigger(availableNow=True), data).awaitTermination()
    return data


def run_available_batches(stream: DataFrame, out_dir: str, handler, mode: str = "append") -> None:
    """Run `stream` with a per-micro-batch handler(batch_df, batch_id); the handler must be idempotent."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out_dir}/checkpoint").outputMode(mode)
    _start(stream.sparkSession, writer.trigger(availableNow=True)).awaitTermination()


def _per_account(valid: DataFrame, processor: AccountFeatures, schema: str, time_mode: str = "None") -> DataFrame:
    keyed = valid.withColumn("event_us", micros("timestamp")).groupBy("account_id")
    return keyed.transformWithState(processor, schema, "Append", time_mode)


def rolling_stream(
    valid: DataFrame, strict: bool = False, window_us: int = WINDOW_US, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per-account rolling features of valid deliveries, one row per delivery; `carry` names further columns to keep."""
    kept = "".join(f", {name} {valid.schema[name].dataType.simpleString()}" for name in carry)
    return _per_account(valid, AccountFeatures(strict, window_us, carry), FEATURE_SCHEMA + kept)


def evicting_rolling_stream(valid: DataFrame, delay: str = "24 hours", window_us: int = WINDOW_US) -> DataFrame:
    """Rolling features with a watermark on event time: late deliveries are dropped, idle accounts evicted."""
    # Watermarks need a zoned timestamp: the instant that shows the naive time in UTC.
    timed = valid.withColumn("event_time", F.timestamp_micros(micros("timestamp"))).withWatermark("event_time", delay)
    return _per_account(timed, AccountFeatures(window_us=window_us, evict=True), FEATURE_SCHEMA, "EventTime")


def snapshot_stream(valid: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """After every micro-batch, the history each touched account holds."""
    return _per_account(valid, AccountSnapshots(window_us=window_us), SNAPSHOT_SCHEMA)
