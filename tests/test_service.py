"""Quality of the live model per day, and score drift per category, against plain calculations."""

import bisect
import math
from collections import defaultdict
from datetime import date

from tests.compare import duck
from txnrisk.plans import monitoring, service


def test_daily_performance(spark):
    d1, d2 = date(2024, 2, 1), date(2024, 2, 2)
    rows = [(d1, 1, 0.9, 1), (d1, 0, 0.9, 1), (d1, 1, 0.4, 0), (d1, 0, 0.1, 0), (d2, 0, 0.3, 0)]
    got = service.daily_performance(spark.createDataFrame(rows, "day date, label int, score double, predicted_fraud int"))
    a, b = got.orderBy("day").collect()
    assert (a.transactions, a.frauds, a.alerts, a.precision, a.recall, a.f1) == (4, 2, 2, 0.5, 0.5, 0.5)
    assert math.isclose(a.auc_pr, 0.5 * 1 / 2 + 0.5 * 2 / 3)
    assert tuple(b) == (d2, 1, 0, 0, 0.0, 0.0, 0.0, None)


def test_score_drift_by_category(spark, small_dir):
    flags = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

    def groups(table, score, day):
        found = defaultdict(list)
        for r in duck(small_dir, f"SELECT * FROM {table}").to_dict("records"):
            for c in [f for f in flags if r[f"merchant_category_{f}"] == 1.0] or ["unseen"]:
                found[(r["scored_at"].date() if day else None, c)].append(r[score])
        return found

    base, log = groups("drift_reference", "prediction", False), groups("prediction_log", "fraud_probability", True)
    got = {(r.day, r.category): r for r in monitoring.score_drift_by_category(spark, small_dir).collect()}
    assert got.keys() == log.keys()
    for key, r in got.items():
        a, b = sorted(base.get((None, key[1]), [])), sorted(log[key])
        assert (r.baseline_rows, r.current_rows) == (len(a), len(b))
        if not a:
            assert (r.ks, r.ks_p, r.wasserstein_norm, r.drifted) == (None, None, None, None)
            continue
        at = sorted({*a, *b})
        gaps = [abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in at]
        mean = sum(a) / len(a)
        spread = max(math.sqrt(sum((x - mean) ** 2 for x in a) / len(a)), 0.001)
        distance = sum(g * (y - x) for g, x, y in zip(gaps, at, at[1:]))
        assert math.isclose(r.ks, max(gaps), abs_tol=1e-12)
        assert math.isclose(r.wasserstein_norm, distance / spread, rel_tol=1e-9, abs_tol=1e-12)
        assert r.drifted == (r.ks_p < 0.05)
