"""Scoring requests, and the raw payment file in CSV form."""

import json

import pytest

from txnrisk.functions.messages import SCORING_FIELDS, check_requests
from txnrisk.plans import history
from txnrisk.sources.tables import RAW_PAYMENTS, read_payments_csv

# Made up for these tests.
REQUEST = dict(zip(SCORING_FIELDS, ["t-1", "C7", "M3", "12.5", "DEBIT", "2024-02-01T10:00:00", 2, 30.25, 9, 0, 1.5, 2]))


def checked(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, request string")
    return [(r.valid, r.missing, r.malformed) for r in check_requests(rows).orderBy("n").collect()]


def test_complete_requests_are_valid_and_others_name_their_fields(spark):
    extra = json.dumps(REQUEST | {"note": "x"})
    absent = json.dumps({k: v for k, v in REQUEST.items() if k not in ("timestamp", "amount")})
    wrong = json.dumps(REQUEST | {"txn_count_24h": 2.5, "account_id": None, "newbalanceDest": "much"})
    assert checked(spark, extra, absent, wrong, "[1]", None) == [
        (True, [], []),
        (False, ["amount", "timestamp"], []),
        (False, [], ["account_id", "txn_count_24h", "newbalanceDest"]),
        (False, list(SCORING_FIELDS), []),
        (False, list(SCORING_FIELDS), []),
    ]


def payments_file(tmp_path, columns):
    # Made-up payments: a quoted text with outer spaces, a comma and a quote, and an empty amount.
    rows = [
        {"seq": 1, "step": 0, "type": '" PAY, ""A"" "', "amount": 0.1, "nameOrig": "C1", "nameDest": "M1"},
        {"seq": 2, "step": 5, "type": "DEBIT", "amount": "", "nameOrig": "C2", "nameDest": "M1"},
        {"seq": 3, "step": 7, "type": "DEBIT", "amount": 1e15, "nameOrig": "C2", "nameDest": "M1"},
    ]
    path = tmp_path / "payments.csv"
    path.write_text("\n".join([",".join(columns), *(",".join(str(r.get(c, 0)) for c in columns) for r in rows)]) + "\n")
    return str(path)


@pytest.mark.parametrize("turn", [1, -1])
def test_the_header_names_the_columns(spark, tmp_path, turn):
    path = payments_file(tmp_path, RAW_PAYMENTS.names[::turn])
    got = read_payments_csv(spark, path)
    assert got.schema == RAW_PAYMENTS
    assert [(r.seq, r.type, r.amount, r.nameDest) for r in got.orderBy("seq").collect()] == [
        (1, ' PAY, "A" ', 0.1, "M1"), (2, "DEBIT", None, "M1"), (3, "DEBIT", 1e15, "M1")]


def test_ingest_takes_a_csv_file(spark, tmp_path):
    path = payments_file(tmp_path, RAW_PAYMENTS.names)
    kept = history.ingest_payments(spark, csv_path=path, out_dir=str(tmp_path / "out"))
    assert sorted(r.seq for r in kept.collect()) == [1, 3]
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [2]
