"""Batch and stream rolling windows: basic cases plus boundary, ties, lateness and nulls."""

import datetime as dt

import numpy as np
import pandas as pd

from txnrisk.operators.rolling import rolling_features
from txnrisk.streaming.state import HOUR_US, Counts, History

SCHEMA = "seq long, account_id string, step int, amount double"


def batch(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = rolling_features(df).orderBy("seq").collect()
    return [r.txn_count_24h for r in out], [r.amount_sum_24h for r in out]


def test_windows_slide_over_uneven_gaps(spark):
    # Hours 3, 10, 26, 30, 51 of one account: the window holds one, then two, then two, then one earlier row.
    rows = [(i, "shop", hour, 2.0**i) for i, hour in enumerate([3, 10, 26, 30, 51])]
    assert batch(spark, rows) == ([0, 1, 2, 2, 1], [0.0, 1.0, 3.0, 6.0, 8.0])


def test_interleaved_accounts_keep_their_own_history(spark):
    rows = [(0, "x", 7, 5.0), (1, "y", 8, 70.0), (2, "z", 8, 1.0), (3, "x", 9, 6.0), (4, "y", 31, 80.0), (5, "x", 33, 7.0)]
    assert batch(spark, rows) == ([0, 0, 0, 1, 1, 1], [0.0, 0.0, 0.0, 5.0, 70.0, 6.0])


def test_exactly_24_hours_older_counts(spark):
    assert batch(spark, [(0, "A", 0, 1.0), (1, "A", 24, 1.0)])[0] == [0, 1]


def test_same_hour_never_counts(spark):
    assert batch(spark, [(0, "A", 0, 10.0), (1, "A", 1, 20.0), (2, "A", 1, 30.0)]) == ([0, 1, 1], [0.0, 10.0, 10.0])


def test_null_amount_is_skipped(spark):
    assert batch(spark, [(0, "A", 0, None), (1, "A", 1, 20.0)]) == ([0, 0], [0.0, 0.0])


def test_result_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(5)
    rows = [(i, f"A{rng.integers(3)}", int(rng.integers(60)), float(rng.integers(1000)) / 4) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = rolling_features(df.repartition(1)).orderBy("seq").collect()
    b = rolling_features(df.repartition(7)).orderBy("seq").collect()
    assert a == b
    # Brute force over all pairs of the tiny input.
    pdf = pd.DataFrame(rows, columns=["seq", "account_id", "step", "amount"])
    for r in a:
        t = pdf.loc[pdf.seq == r.seq, "step"].iloc[0]
        win = pdf[(pdf.account_id == r.account_id) & (pdf.step >= t - 24) & (pdf.step < t)]
        assert r.txn_count_24h == len(win)
        assert abs(r.amount_sum_24h - win.amount.sum()) < 1e-6


def stream(hours, amounts, strict=False):
    history = History(Counts(), lambda hour: Counts())
    found = [history.deliver(h * HOUR_US, float(a), strict) for h, a in zip(hours, amounts)]
    return [n for n, _ in found], [total for _, total in found]


def test_stream_counts_earlier_arrivals_at_the_same_time():
    assert stream([0, 1, 1], [10, 20, 30]) == ([0, 1, 2], [0.0, 10.0, 30.0])


def test_stream_strict_matches_the_batch_rule_on_ties():
    assert stream([0, 1, 1], [10, 20, 30], strict=True) == ([0, 1, 1], [0.0, 10.0, 10.0])


def test_stream_boundary_counts_like_batch():
    assert stream([0, 24], [1, 1])[0] == [0, 1]


def test_stream_pruned_history_is_gone_for_a_late_event():
    assert stream([0, 30, 1], [10, 20, 30]) == ([0, 0, 1], [0.0, 0.0, 20.0])


def test_stream_later_event_time_arrived_earlier_counts():
    assert stream([5, 3], [1, 2]) == ([0, 1], [0.0, 1.0])


def test_stream_query_survives_a_restart(spark, tmp_path):
    """Two runs over a topic folder that grows in between equal one run over the whole topic."""
    from txnrisk.plans.messages import valid_messages
    from txnrisk.sources.messages import stream_topic
    from txnrisk.sources.tables import MESSAGES
    from txnrisk.streaming.jobs import rolling_stream, run_available

    def msg(i, acct, hour, amount):
        # Made-up messages for the test.
        body = (
            f'{{"transaction_id": "t{i}", "account_id": "{acct}", "receiver_id": "R", "amount": {amount}, '
            f'"merchant_category": "PAYMENT", "timestamp": "2024-02-01T{hour:02d}:00:00", "is_fraud": false, '
            '"oldbalanceOrg": 1.0, "newbalanceOrig": 1.0, "oldbalanceDest": 0.0, "newbalanceDest": 0.0}'
        )
        return (0, i, acct.encode(), body.encode(), "t", dt.datetime(2024, 2, 1, hour, 0, i))

    rows = [msg(0, "A", 0, 10), msg(1, "A", 1, 20), msg(2, "B", 1, 5), msg(3, "A", 1, 30), msg(4, "A", 23, 1), msg(5, "A", 2, 7)]
    topic = tmp_path / "topic"
    spark.createDataFrame(rows[:3], MESSAGES).coalesce(1).write.parquet(str(topic / "part1"))
    out = str(tmp_path / "run")
    def run():
        src = stream_topic(spark, str(topic / "*"), max_files=1)
        return run_available(rolling_stream(valid_messages(src)), out)
    run()
    spark.createDataFrame(rows[3:], MESSAGES).coalesce(1).write.parquet(str(topic / "part2"))
    data = run()
    got = {r.topic_offset: (r.txn_count_24h, r.amount_sum_24h) for r in spark.read.parquet(data).collect()}
    # Arrival follows publish time: offset 5 (published 02:00) comes before offset 4 (23:00).
    assert got == {0: (0, 0.0), 1: (1, 10.0), 2: (0, 0.0), 3: (2, 30.0), 5: (3, 60.0), 4: (4, 67.0)}
