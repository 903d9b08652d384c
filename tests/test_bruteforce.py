"""Queries without a SQL statement, checked against brute force over the same small tables."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from txnrisk.plans import live, messages, monitoring


def valid_frame(spark, data_dir):
    return messages.parse_messages(spark, data_dir).toPandas().merge(
        pd.read_parquet(f"{data_dir}/payment_messages.parquet")[["topic_partition", "topic_offset", "published_at"]],
        on=["topic_partition", "topic_offset"],
    )


def test_probability_quantiles_meet_the_rank_bound(spark, data_dir):
    got = monitoring.approx_probability_quantiles(spark, data_dir).toPandas()
    log = pd.read_parquet(f"{data_dir}/prediction_log.parquet")
    log["day"] = log["scored_at"].dt.date
    for r in got.itertuples():
        vals = np.sort(log.loc[log["day"] == r.day, "fraud_probability"].to_numpy())
        n = len(vals)
        assert r.rows == n
        lo = np.searchsorted(vals, r.value, side="left") + 1
        hi = np.searchsorted(vals, r.value, side="right")
        target = r.level * n
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.001 * n + 1


def test_distinct_senders_within_the_stated_error(spark, data_dir):
    got = live.distinct_senders_per_hour_approx(spark, data_dir).toPandas()
    v = valid_frame(spark, data_dir)
    v["hour"] = v["timestamp"].dt.floor("h")
    exact = v.groupby("hour").agg(deliveries=("account_id", "size"), senders=("account_id", "nunique"))
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact.loc[pd.Timestamp(r.window_start)]
        assert r.deliveries == e.deliveries
        assert abs(r.senders - e.senders) <= 0.05 * e.senders + 1


def test_heavy_senders_meet_the_bounds(spark, data_dir):
    got = live.heavy_sender_accounts_approx(spark, data_dir).toPandas().set_index("account_id")
    v = valid_frame(spark, data_dir)
    counts = v["account_id"].value_counts()
    n = len(v)
    assert (got["total"] == n).all()
    for acct, c in counts.items():
        if c >= 0.01 * n:
            assert acct in got.index
        if c < 0.009 * n:
            assert acct not in got.index
    for acct, r in got.iterrows():
        assert counts[acct] <= r.estimate <= counts[acct] + 0.001 * n


def test_late_messages_match_a_scan(spark, data_dir):
    got = messages.late_messages(spark, data_dir).toPandas()
    v = valid_frame(spark, data_dir).sort_values(["topic_partition", "topic_offset"])
    v["prev_max"] = v.groupby("topic_partition")["timestamp"].transform(lambda s: s.cummax().shift(1))
    late = v[v["prev_max"] > v["timestamp"]]
    assert sorted(zip(got.topic_partition, got.topic_offset)) == sorted(zip(late.topic_partition, late.topic_offset))
    merged = got.merge(late, on=["topic_partition", "topic_offset"])
    hours = (merged["prev_max"] - merged["timestamp_y"]).dt.total_seconds() / 3600
    assert np.allclose(merged["late_hours"], hours)


def test_state_snapshot_matches_a_replay(spark, small_dir):
    got = live.stream_state_snapshot(spark, small_dir).toPandas().set_index("account_id")
    v = valid_frame(spark, small_dir).sort_values(["published_at", "topic_partition", "topic_offset"])
    window = pd.Timedelta(hours=24)
    expected = {}
    for acct, rows in v.groupby("account_id", sort=False):
        hist = []
        for r in rows.itertuples():
            hist = [(t, a) for t, a in hist if t >= r.timestamp - window]
            hist.append((r.timestamp, r.amount))
        expected[acct] = (len(hist), min(t for t, _ in hist), max(t for t, _ in hist), math.fsum(a for _, a in hist))
    assert set(got.index) == set(expected)
    for acct, (n, lo, hi, s) in expected.items():
        r = got.loc[acct]
        assert (r.entries, pd.Timestamp(r.oldest), pd.Timestamp(r.newest)) == (n, lo, hi)
        assert r.amount_sum == pytest.approx(s, rel=1e-12)


def test_published_messages_are_in_time_order_per_key(spark, small_dir):
    out = messages.publish_transaction_messages(spark, small_dir).toPandas()
    body = out["msg_value"].map(lambda b: json.loads(bytes(b)))
    out["ts"] = body.map(lambda d: d["timestamp"])
    out["key"] = out["msg_key"].map(bytes)
    for _, g in out.groupby("key"):
        g = g.sort_values("key_position")
        assert list(g["key_position"]) == list(range(len(g)))
        assert list(zip(g["ts"], g["seq"])) == sorted(zip(g["ts"], g["seq"]))
