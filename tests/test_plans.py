"""Physical plans: no row-at-a-time Python, no single-task exchange over whole tables, pruned scans."""

import os
import re

import pytest

from txnrisk.plans import history, live


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    jvm = df.sparkSession._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", [history.rolling_features, history.hourly_fraud_rates, history.busiest_24h_windows,
                                 history.embedding_coverage])
def test_history_plans_stay_distributed_and_in_the_jvm(spark, tiny, job):
    df = job(spark, tiny)
    text = plan_text(df)
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text or "TakeOrderedAndProject" in text


def test_rolling_scan_reads_only_needed_columns(spark, tiny):
    text = formatted(history.rolling_features(spark, tiny).select("seq", "txn_count_24h"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("isFlaggedFraud" not in s for s in schemas)


def test_stream_rows_are_one_per_valid_delivery(spark, tiny):
    from txnrisk.plans.messages import parse_messages

    out = live.stream_rolling_features(spark, tiny)
    keys = out.select("topic_partition", "topic_offset")
    assert keys.count() == keys.distinct().count() == parse_messages(spark, tiny).count()
