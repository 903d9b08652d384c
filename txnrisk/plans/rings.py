"""Fraud rings: accounts that fraud-labelled payments link, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import MONEY_DECIMAL
from txnrisk.operators.components import connected_components
from txnrisk.operators.lookup import lookup_join
from txnrisk.operators.payments import valid_records
from txnrisk.sources.tables import read_table


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with a fraud-labelled payment, its ring (the smallest account name in it) and the ring's totals.

    Payments are reduced to one link per pair of accounts first, so a busy pair costs one row.
    """
    frauds = valid_records(read_table(spark, data_dir, "payments")).filter("isFraud = 1")
    links = frauds.groupBy("nameOrig", "nameDest").agg(
        F.count("*").alias("records"), F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("amount")
    )
    links = links.checkpoint()
    linked = connected_components(links, "nameOrig", "nameDest")
    accounts = links.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    # An account that only paid itself has no component of its own.
    members = accounts.join(linked, F.col("account") == F.col("node"), "left").select(
        "account", F.coalesce("component", "account").alias("ring")
    )
    members = members.checkpoint()
    sizes = members.groupBy("ring").agg(F.count("*").alias("ring_accounts"))
    totals = (
        links.join(members, F.col("nameOrig") == F.col("account"))
        .groupBy("ring")
        .agg(F.sum("records").alias("ring_records"), F.sum("amount").cast("double").alias("ring_amount"))
    )
    rings = lookup_join(members, sizes.join(totals, "ring"), ["ring"], "inner")
    return rings.select("account", "ring", "ring_accounts", "ring_records", "ring_amount")


FRAUD_RINGS_SQL = """
WITH RECURSIVE rec AS (
  SELECT * FROM payments WHERE amount IS NOT NULL AND nameDest IS NOT NULL AND oldbalanceOrg IS NOT NULL
    AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq) = 1),
fraud AS (SELECT * FROM rec WHERE isFraud = 1),
link AS (SELECT nameOrig AS a, nameDest AS b FROM fraud UNION SELECT nameDest, nameOrig FROM fraud),
reach(a, b) AS (SELECT a, a FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
member AS (SELECT a AS account, min(b) AS ring FROM reach GROUP BY a),
size AS (SELECT ring, count(*) AS ring_accounts FROM member GROUP BY ring),
total AS (SELECT ring, count(*) AS ring_records, sum(amount) AS ring_amount
          FROM fraud JOIN member ON nameOrig = account GROUP BY ring)
SELECT account, ring, ring_accounts, ring_records, ring_amount FROM member JOIN size USING (ring) JOIN total USING (ring)
"""
