"""The ingest job: quarantine, canonical columns, stable ids and the historical/streaming cut."""

import math
import os

from pyspark.sql import functions as F

from tests.compare import duck
from txnrisk.plans import history


def test_ingest_splits_quarantines_and_keeps_ids_stable(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first = history.ingest_payments(spark, d, out_dir=str(tmp_path / "a"))
    again = history.ingest_payments(spark, d, out_dir=str(tmp_path / "b"))
    counts = duck(d, """
        WITH rec AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1)
        SELECT count(*) FILTER (WHERE amount IS NOT NULL AND nameDest IS NOT NULL AND oldbalanceOrg IS NOT NULL
                 AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL) AS valid,
               count(*) AS records FROM rec""").iloc[0]
    n = int(counts["valid"])
    assert first.count() == n
    assert first.filter(F.col("split") == "historical").count() == math.floor(n * 0.8)
    quarantine = spark.read.parquet(str(tmp_path / "a" / "quarantine"))
    assert quarantine.count() == int(counts["records"]) - n
    assert first.select("transaction_id").distinct().count() == n
    pairs = first.select("seq", "transaction_id").join(again.select("seq", F.col("transaction_id").alias("t2")), "seq")
    assert pairs.filter(F.col("transaction_id") != F.col("t2")).count() == 0
    hist_max = first.filter("split = 'historical'").agg(F.max(F.struct("timestamp", "seq"))).first()[0]
    stream_min = first.filter("split = 'streaming'").agg(F.min(F.struct("timestamp", "seq"))).first()[0]
    assert tuple(hist_max) < tuple(stream_min)
