"""Message validation: coercions that pass, and every reject reason with its field."""

import datetime as dt
import json

from txnrisk.functions.messages import validate
from txnrisk.plans.messages import message_values
from txnrisk.sources.tables import MESSAGES

# Made up for the test: a customer pays in at a till shortly before midnight on a leap day.
GOOD = {
    "transaction_id": "till-7/000481", "account_id": "C5550123", "receiver_id": "M90817", "amount": 37.25,
    "merchant_category": "CASH_IN", "timestamp": "2024-02-29T23:41:07", "is_fraud": 0, "oldbalanceOrg": 1204.5,
    "newbalanceOrig": 1241.75, "oldbalanceDest": 88000.0, "newbalanceDest": 87962.75,
}


def check(spark, values):
    rows = [(0, i, b"A", v, "t", dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    out = validate(spark.createDataFrame(rows, MESSAGES)).drop("_part").orderBy("topic_offset").collect()
    return out


def variant(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


def test_a_complete_message_is_valid(spark):
    (row,) = check(spark, [json.dumps(GOOD).encode()])
    assert row.reason is None and row.field is None
    assert row.timestamp == dt.datetime(2024, 2, 29, 23, 41, 7) and row.amount == 37.25 and row.is_fraud == 0


def test_coercions_that_stay_valid(spark):
    rows = check(spark, [variant(is_fraud=True), variant(is_fraud="1"), variant(amount="1.5"), variant(extra="x" * 5000)])
    assert [r.reason for r in rows] == [None] * 4
    assert [r.is_fraud for r in rows[:2]] == [1, 1]
    assert rows[2].amount == 1.5


def test_every_reject_reason(spark):
    values = [
        b"{bad",
        b"[1]",
        variant(receiver_id=KeyError),
        variant(amount="x"),
        b'{"transaction_id": "\xff\xfe"}',
        variant(amount=None),
        variant(account_id=7),
        variant(is_fraud=1.5),
        variant(timestamp="yesterday"),
    ]
    got = [(r.reason, r.field) for r in check(spark, values)]
    assert got == [
        ("not_json", None),
        ("not_object", None),
        ("missing_field", "receiver_id"),
        ("bad_value", "amount"),
        ("not_utf8", None),
        ("bad_value", "amount"),
        ("bad_value", "account_id"),
        ("bad_value", "is_fraud"),
        ("bad_value", "timestamp"),
    ]


def test_the_first_bad_field_in_required_order_is_named(spark):
    (row,) = check(spark, [variant(newbalanceDest=KeyError, amount="x")])
    assert (row.reason, row.field) == ("bad_value", "amount")


def test_published_messages_parse_back_unchanged(spark):
    recs = spark.createDataFrame(
        [("t1", "A", "B", 1e7 + 0.01, "PAYMENT", dt.datetime(2024, 1, 1, 5), 1, 1.0, 0.1, 3e-5, 123456789.25)],
        "transaction_id string, account_id string, receiver_id string, amount double, merchant_category string, "
        "timestamp timestamp_ntz, is_fraud int, oldbalanceOrg double, newbalanceOrig double, oldbalanceDest double, "
        "newbalanceDest double",
    )
    msgs = message_values(recs).selectExpr("0 as topic_partition", "0L as topic_offset", "msg_key", "msg_value")
    (row,) = validate(msgs).collect()
    assert row.reason is None
    assert json.loads(row.msg_value)["is_fraud"] is True
    assert (row.amount, row.oldbalanceDest, row.newbalanceDest) == (1e7 + 0.01, 3e-5, 123456789.25)
    assert row.timestamp == dt.datetime(2024, 1, 1, 5)


def test_published_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rec = spark.sql(
        "select 't' transaction_id, 'A' account_id, 'B' receiver_id, 1d amount, 'DEBIT' merchant_category, 0 is_fraud, "
        "timestamp_ntz'2024-03-10 02:00:00' timestamp, 1d oldbalanceOrg, 1d newbalanceOrig, 1d oldbalanceDest, 1d newbalanceDest"
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = message_values(rec).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert json.loads(row.msg_value)["timestamp"] == "2024-03-10T02:00:00"
