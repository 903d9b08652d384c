"""The scoring stream: a topic of several files, restarts, dropped and evicted history, repeated batches, lookups."""

import datetime as dt
import json
import shutil
from txnrisk.plans import live
from txnrisk.sources.messages import read_topic
from txnrisk.sources.prediction_log import write_log
from txnrisk.sources.tables import MESSAGES, read_table


def scores(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_topic_of_several_files_scores_like_one_file(spark, small_dir, tmp_path):
    for name in ("model_runs", "booster_trees", "account_embeddings"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    read_topic(spark, small_dir).repartition(3, "topic_partition").write.parquet(str(tmp_path / "payment_messages.parquet"))
    one = scores(live.score_message_stream(spark, small_dir))
    assert one and one == scores(live.score_message_stream(spark, str(tmp_path)))


def test_a_repeated_batch_replaces_its_log(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "prediction_log").limit(5)
    for _ in range(2):
        write_log(rows, str(tmp_path / "batch=0"))
    assert spark.read.json(str(tmp_path / "batch=0")).count() == 5


def test_scoring_resumes_after_a_stop(spark, small_dir, tmp_path):
    """A topic that grows between two runs is scored as if it had been whole from the start."""
    for name in ("model_runs", "booster_trees", "account_embeddings"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    messages = read_topic(spark, small_dir)
    early = messages.orderBy("published_at", "topic_partition", "topic_offset").limit(int(messages.count() / 2)).checkpoint()
    topic, out = tmp_path / "payment_messages.parquet", str(tmp_path / "out")
    early.coalesce(1).write.parquet(str(topic))
    first = scores(live.score_message_stream(spark, str(tmp_path), out_dir=out))
    messages.exceptAll(early).coalesce(1).write.mode("append").parquet(str(topic))
    both = scores(live.score_message_stream(spark, str(tmp_path), out_dir=out))
    assert 0 < len(first) < len(both) and set(first) < set(both)
    assert both == scores(live.score_message_stream(spark, small_dir))


def test_late_deliveries_are_dropped_and_idle_accounts_forgotten(spark, tmp_path):
    def message(offset, account, published, event):
        # Made-up payments for the test.
        body = dict.fromkeys(("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"), 0.0) | {
            "transaction_id": f"t{offset}", "account_id": account, "receiver_id": "r", "amount": 10.0 + offset,
            "merchant_category": "PAYMENT", "timestamp": f"2024-02-{event}:00:00", "is_fraud": False,
        }
        when = dt.datetime.fromisoformat(f"2024-02-{published}:00:00")
        return 0, offset, account.encode(), json.dumps(body).encode(), "t", when

    rows = [
        message(0, "idle", "01T10", "01T10"), message(1, "busy", "01T12", "01T12"),
        message(2, "busy", "04T01", "04T00"), message(3, "busy", "05T01", "03T12"), message(4, "busy", "05T02", "01T13"),
        message(5, "idle", "06T01", "05T01"), message(6, "busy", "06T02", "04T13"),
    ]
    spark.createDataFrame(rows, MESSAGES).write.parquet(str(tmp_path / "payment_messages.parquet"))
    out = live.stream_rolling_features_evicting(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    got = {r["topic_offset"]: (r["txn_count_24h"], r["amount_sum_24h"]) for r in out.collect()}
    # Offset 4 came on the 5th for the 1st, more than a day behind the 4th.
    assert got == {0: (0, 0.0), 1: (0, 0.0), 2: (0, 0.0), 3: (1, 12.0), 5: (0, 0.0), 6: (1, 12.0)}
    held = []
    for batch in range(len(list((tmp_path / "out" / "checkpoint" / "commits").glob("[0-9]*")))):
        state = spark.read.format("statestore").option("stateVarName", "totals").option("batchId", batch)
        held.append({r["key"]["account_id"] for r in state.load(str(tmp_path / "out" / "checkpoint")).collect()})
    # The idle account is forgotten once the watermark has left it behind, and known again after its next payment.
    assert held[0] == held[-1] == {"idle", "busy"} and {"busy"} in held
