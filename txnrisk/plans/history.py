"""Jobs over the raw payment history: ingest, data quality, time splits, rolling features and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.columns import money_sum, ratio
from txnrisk.operators import payments as pay
from txnrisk.operators.lookup import lookup_join
from txnrisk.operators.ordering import running
from txnrisk.operators.rolling import rolling_features as add_rolling
from txnrisk.operators.rolling import windowed_activity
from txnrisk.session import run_dir, shared_dir
from txnrisk.sources.tables import read_payments_csv, read_table

INGEST_COLUMNS = [
    *pay.RAW_COLUMNS,
    "account_id",
    "receiver_id",
    "merchant_category",
    "is_fraud",
    "timestamp",
    "transaction_id",
    "split",
]


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def canonical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records, one per seq, with canonical columns."""
    return pay.normalize(pay.valid_records(raw_payments(spark, data_dir)))


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `canonical_records`, but de-duplicated once into the shared folder, for jobs that read whole records repeatedly."""
    shared_dir(spark)
    return pay.normalize(pay.valid_records(raw_payments(spark, data_dir)).checkpoint())


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, copies and incomplete rows included, with canonical columns beside the raw ones."""
    return pay.normalize(raw_payments(spark, data_dir))


def ingest_payments(
    spark: SparkSession,
    data_dir: str | None = None,
    fraction: float = config.TRAIN_FRACTION,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Quarantine incomplete records, then write historical and streaming tables with ids.

    The records come from the table `payments` of `data_dir`, or from the CSV file at `csv_path`.
    Writes ``quarantine/`` (incomplete records, unchanged) and ``records/``
    partitioned by split, and returns the records read back.
    """
    out_dir = out_dir or run_dir(spark, "ingest_payments")
    raw = read_payments_csv(spark, csv_path) if csv_path else raw_payments(spark, data_dir)
    # De-duplicate once into the shared folder; quarantine, time cuts and the
    # final write all read that table instead of shuffling the raw file again.
    records = pay.one_per_seq(raw).checkpoint(eager=True)
    records.filter(~pay.complete()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = pay.with_transaction_id(pay.normalize(records.filter(pay.complete())))
    split = pay.split_history(valid, fraction).select(*INGEST_COLUMNS)
    split.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/records")
    back = spark.read.parquet(f"{out_dir}/records")
    return back.select(*INGEST_COLUMNS)


def split_records(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Canonical valid records with split 'train', 'test' or 'streaming'."""
    return pay.split_records(canonical_records(spark, data_dir), fraction)


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Train, test and streaming sides by exact position in (event time, seq) order."""
    return split_records(spark, data_dir, fraction).select("seq", "timestamp", "split")


def repeated_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seqs delivered more than once: number of copies and whether all copies agree."""
    raw = raw_payments(spark, data_dir)
    # Grouping treats nulls as equal, so distinct whole rows per seq are counted exactly.
    rows = raw.groupBy(*pay.RAW_COLUMNS).agg(F.count("*").alias("n"))
    per_seq = rows.groupBy("seq").agg(F.sum("n").alias("copies"), F.count("*").alias("variants"))
    return per_seq.filter(F.col("copies") > 1).select(
        "seq", F.col("copies").cast("long").alias("copies"), (F.col("variants") == 1).alias("identical")
    )


def late_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose event hour lies behind a record earlier in the file, with the lag in hours."""
    records = pay.one_per_seq(raw_payments(spark, data_dir)).select("seq", "step")
    scanned = running(records, order=["seq"], maxes=["step"], exclusive=True)
    late = scanned.filter(F.col("run_step") > F.col("step"))
    return late.select(
        "seq",
        "step",
        F.col("run_step").cast("int").alias("max_earlier_step"),
        (F.col("run_step") - F.col("step")).cast("long").alias("late_hours"),
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records held back, by the required column that is missing, plus 'any'."""
    records = pay.one_per_seq(raw_payments(spark, data_dir))
    cols = list(pay.REQUIRED_COLUMNS)
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    aggs.append(F.count_if(~pay.complete()).alias("any"))
    counts = records.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in [*cols, "any"])
    return counts.selectExpr(f"stack({len(cols) + 1}, {stacked}) as (column_name, null_records)").select(
        "column_name", F.col("null_records").cast("long")
    )


def rolling_features(spark: SparkSession, data_dir: str, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Each valid record's sender count and amount sum over [t - 24 h, t), all splits together."""
    records = canonical_records(spark, data_dir)
    featured = add_rolling(records, hours=hours)
    return featured.select("seq", "account_id", "timestamp", "txn_count_24h", "amount_sum_24h")


def historical_records(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    records = pay.with_transaction_id(stored_records(spark, data_dir))
    return pay.split_history(records, fraction).filter(F.col("split") == "historical")


def featured_history(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Historical records with rolling features computed over historical records only."""
    return add_rolling(historical_records(spark, data_dir, fraction))


def build_feature_table(
    spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION, out_dir: str | None = None
) -> DataFrame:
    """Write the featured historical table, every canonical column kept, and return it."""
    out_dir = out_dir or run_dir(spark, "feature_table")
    featured_history(spark, data_dir, fraction).drop("split").write.mode("overwrite").parquet(f"{out_dir}/features")
    back = spark.read.parquet(f"{out_dir}/features")
    return back.select("seq", "account_id", "timestamp", "amount", "txn_count_24h", "amount_sum_24h")


def hourly_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, fraud and amounts per event hour and exact type."""
    records = canonical_records(spark, data_dir)
    fraud = F.col("isFraud") == 1
    agg = records.groupBy("timestamp", "type").agg(
        F.count("*").alias("records"),
        F.count_if(fraud).alias("fraud"),
        money_sum("amount").alias("amount_sum"),
        F.coalesce(money_sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount_sum"),
    )
    return agg.select(
        "timestamp",
        "type",
        "records",
        "fraud",
        ratio(F.col("fraud"), F.col("records")).alias("fraud_share"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
        "fraud_amount_sum",
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exact type value with counts, amount range and its canonical spelling."""
    records = pay.one_per_seq(raw_payments(spark, data_dir))
    agg = records.groupBy("type").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("isFraud") == 1).alias("fraud"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.withColumn("canonical", F.upper(F.trim("type")))


def _ranked_top(df: DataFrame, k: int, order) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def mule_receivers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Receivers with the most distinct senders of fraud-labelled transfers."""
    records = canonical_records(spark, data_dir)
    fraud = F.col("isFraud") == 1
    per_pair = records.groupBy("nameDest", "nameOrig").agg(
        F.count("*").alias("records"),
        F.count_if(fraud).alias("fraud_records"),
        F.sum(F.when(fraud, F.col("amount").cast("decimal(38,6)"))).alias("fraud_amount"),
    )
    per_dest = per_pair.groupBy("nameDest").agg(
        F.count_if(F.col("fraud_records") > 0).alias("fraud_senders"),
        F.sum("fraud_records").cast("long").alias("fraud_records"),
        F.coalesce(F.sum("fraud_amount").cast("double"), F.lit(0.0)).alias("fraud_amount"),
        F.sum("records").cast("long").alias("records"),
    )
    ranked = _ranked_top(
        per_dest.filter(F.col("fraud_senders") > 0),
        k,
        [F.col("fraud_senders").desc(), F.col("fraud_amount").desc(), F.col("nameDest").asc()],
    )
    return ranked.select("rank", "nameDest", "fraud_senders", "fraud_records", "fraud_amount", "records")


def top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The busiest sending accounts and their share of all valid records."""
    records = canonical_records(spark, data_dir)
    per = records.groupBy("nameOrig").agg(
        F.count("*").alias("records"),
        money_sum("amount").alias("amount_sum"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    ).checkpoint(eager=True)
    # The total comes from the per-account table, not from another pass over the records.
    total = per.agg(F.sum("records")).first()[0] or 0
    ranked = _ranked_top(per, k, [F.col("records").desc(), F.col("nameOrig").asc()])
    return ranked.select(
        "rank",
        "nameOrig",
        "records",
        (F.col("records") / F.lit(float(total))).alias("share"),
        "amount_sum",
        "first_step",
        "last_step",
    )


QUANTILE_LEVELS = (0.5, 0.9, 0.99, 1.0)


def amount_quantiles_by_type(spark: SparkSession, data_dir: str, levels=QUANTILE_LEVELS) -> DataFrame:
    """Exact nearest-rank amount quantiles per (type, isFraud)."""
    records = canonical_records(spark, data_dir).select("type", "isFraud", "amount", "seq", F.lit(1).alias("one"))
    ranked = running(records, order=["amount", "seq"], group=["type", "isFraud"], sums=["one"])
    sizes = records.groupBy("type", "isFraud").agg(F.count("*").alias("records"))
    # One row per group and level; broadcast only when its row count is small.
    wanted = sizes.withColumn("level", F.explode(F.array(*[F.lit(float(q)) for q in levels]))).withColumn(
        "run_one", F.ceil(F.col("level") * F.col("records")).cast("long")
    )
    picked = lookup_join(ranked.select("type", "isFraud", "run_one", "amount"), wanted, ["type", "isFraud", "run_one"], "inner")
    return picked.select("type", "isFraud", "level", "records", F.col("amount").alias("value"))


def busiest_24h_windows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Accounts with the most transactions and largest amount inside one trailing 24-hour window."""
    records = canonical_records(spark, data_dir)
    per_hour = windowed_activity(records)
    per_account = per_hour.groupBy(F.col("account_id").alias("nameOrig")).agg(
        F.max(F.col("txn_count_24h") + 1).cast("long").alias("peak_count"),
        F.max(F.col("amount_sum_24h") + F.col("max_amount")).alias("peak_amount"),
    )
    ranked = _ranked_top(
        per_account, k, [F.col("peak_count").desc(), F.col("peak_amount").desc(), F.col("nameOrig").asc()]
    )
    return ranked.select("rank", "nameOrig", "peak_count", "peak_amount")


def fraud_rate_by_activity(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Fraud share of historical records by the sender's prior-24-hour count (0..4, 5+)."""
    featured = featured_history(spark, data_dir, fraction)
    bucket = F.when(F.col("txn_count_24h") < 5, F.col("txn_count_24h").cast("string")).otherwise(F.lit("5+"))
    agg = featured.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        money_sum("amount_sum_24h").alias("total_sum"),
    )
    return agg.select(
        "bucket",
        "records",
        "fraud",
        ratio(F.col("fraud"), F.col("records")).alias("fraud_share"),
        (F.col("total_sum") / F.col("records")).alias("mean_amount_sum_24h"),
    )


def embedding_coverage(spark: SparkSession, data_dir: str, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Share of records per split whose sender or receiver has a published embedding."""
    records = split_records(spark, data_dir, fraction).select("split", "nameOrig", "nameDest")
    embedded = read_table(spark, data_dir, "account_embeddings").select("account_id")
    senders = embedded.select(F.col("account_id").alias("nameOrig"), F.lit(1).alias("s_hit"))
    receivers = embedded.select(F.col("account_id").alias("nameDest"), F.lit(1).alias("r_hit"))
    flagged = lookup_join(lookup_join(records, senders, "nameOrig"), receivers, "nameDest")
    s, r = F.col("s_hit").isNotNull(), F.col("r_hit").isNotNull()
    agg = flagged.groupBy("split").agg(
        F.count("*").alias("records"),
        F.count_if(s).alias("sender_covered"),
        F.count_if(r).alias("receiver_covered"),
        F.count_if(s & r).alias("both_covered"),
    )
    return agg.select(
        "split",
        "records",
        "sender_covered",
        "receiver_covered",
        "both_covered",
        ratio(F.col("sender_covered"), F.col("records")).alias("sender_share"),
        ratio(F.col("receiver_covered"), F.col("records")).alias("receiver_share"),
    )


def rule_flag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the legacy rule flag with the fraud label, per exact type."""
    records = pay.one_per_seq(raw_payments(spark, data_dir))
    p, a = F.col("isFlaggedFraud") == 1, F.col("isFraud") == 1
    agg = records.groupBy("type").agg(
        F.count_if(~p & ~a).alias("tn"),
        F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"),
        F.count_if(p & a).alias("tp"),
    )
    return agg.select(
        "type",
        "tn",
        "fp",
        "fn",
        "tp",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def balance_mismatch_profile(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Per exact type: how often balances do not add up, and how often the sender is emptied.

    A sender mismatch is |oldbalanceOrg - amount - newbalanceOrig| > tolerance, a
    receiver mismatch |oldbalanceDest + amount - newbalanceDest| > tolerance.  An
    emptied sender had a positive balance and ends at 0; fraud usually does that,
    so its fraud share shows how much the balance features carry.
    """
    records = canonical_records(spark, data_dir)
    tol = F.lit(float(tolerance))
    sender = F.abs(F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig")) > tol
    receiver = F.abs(F.col("oldbalanceDest") + F.col("amount") - F.col("newbalanceDest")) > tol
    emptied = (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)
    fraud = F.col("isFraud") == 1
    agg = records.groupBy("type").agg(
        F.count("*").alias("records"),
        F.count_if(sender).alias("sender_mismatch"),
        F.count_if(receiver).alias("receiver_mismatch"),
        F.count_if(emptied).alias("emptied_sender"),
        F.count_if(emptied & fraud).alias("emptied_fraud"),
        F.count_if(fraud).alias("fraud"),
    )
    return agg.select(
        "type", "records", "sender_mismatch", "receiver_mismatch", "emptied_sender", "emptied_fraud", "fraud",
        ratio(F.col("emptied_fraud"), F.col("fraud")).alias("fraud_emptying_share"),
    )


# DuckDB statements that state the same results over the tables as views, used as tests.
VALID_RECORDS_CTE = """
rec AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1),
valid AS (
  SELECT *, nameOrig AS account_id, nameDest AS receiver_id, type AS merchant_category, isFraud AS is_fraud,
         TIMESTAMP '2024-01-01 00:00:00' + step * INTERVAL 1 HOUR AS "timestamp"
  FROM rec
  WHERE amount IS NOT NULL AND nameDest IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
    AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL),
ordered AS (SELECT *, row_number() OVER (ORDER BY step, seq) AS pos, count(*) OVER () AS n FROM valid),
cuts AS (SELECT *, floor(n * 0.8) AS h, floor(floor(n * 0.8) * 0.8) AS t FROM ordered),
splits AS (SELECT *, CASE WHEN pos <= t THEN 'train' WHEN pos <= h THEN 'test' ELSE 'streaming' END AS split FROM cuts)
"""

NORMALIZE_TRANSACTIONS_SQL = """
SELECT *, nameOrig AS account_id, nameDest AS receiver_id, type AS merchant_category, isFraud AS is_fraud,
       TIMESTAMP '2024-01-01 00:00:00' + step * INTERVAL 1 HOUR AS "timestamp"
FROM payments
"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {VALID_RECORDS_CTE} SELECT seq, \"timestamp\", split FROM splits"

REPEATED_PAYMENT_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments), c AS (SELECT seq, count(*) AS copies FROM payments GROUP BY seq),
v AS (SELECT seq, count(*) AS variants FROM d GROUP BY seq)
SELECT c.seq, c.copies::BIGINT AS copies, v.variants = 1 AS identical FROM c JOIN v USING (seq) WHERE c.copies > 1
"""

LATE_PAYMENT_RECORDS_SQL = """
WITH rec AS (SELECT seq, step FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1),
m AS (SELECT seq, step, max(step) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM rec)
SELECT seq, step, mx AS max_earlier_step, (mx - step)::BIGINT AS late_hours FROM m WHERE mx > step
"""

QUARANTINE_SUMMARY_SQL = """
WITH rec AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT column_name, null_records::BIGINT AS null_records FROM (
  SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_records FROM rec UNION ALL
  SELECT 'nameDest', count(*) FILTER (WHERE nameDest IS NULL) FROM rec UNION ALL
  SELECT 'oldbalanceOrg', count(*) FILTER (WHERE oldbalanceOrg IS NULL) FROM rec UNION ALL
  SELECT 'newbalanceOrig', count(*) FILTER (WHERE newbalanceOrig IS NULL) FROM rec UNION ALL
  SELECT 'oldbalanceDest', count(*) FILTER (WHERE oldbalanceDest IS NULL) FROM rec UNION ALL
  SELECT 'newbalanceDest', count(*) FILTER (WHERE newbalanceDest IS NULL) FROM rec UNION ALL
  SELECT 'any', count(*) FILTER (WHERE amount IS NULL OR nameDest IS NULL OR oldbalanceOrg IS NULL
     OR newbalanceOrig IS NULL OR oldbalanceDest IS NULL OR newbalanceDest IS NULL) FROM rec)
"""

ROLLING_FEATURES_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT seq, account_id, "timestamp",
  count(amount) OVER w AS txn_count_24h,
  coalesce(sum(amount::DECIMAL(38,6)) OVER w, 0)::DOUBLE AS amount_sum_24h
FROM valid
WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

BUILD_FEATURE_TABLE_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT seq, account_id, "timestamp", amount,
  count(amount) OVER w AS txn_count_24h,
  coalesce(sum(amount::DECIMAL(38,6)) OVER w, 0)::DOUBLE AS amount_sum_24h
FROM splits WHERE split <> 'streaming'
WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

HOURLY_FRAUD_RATES_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT "timestamp", type, count(*) AS records, count(*) FILTER (WHERE isFraud = 1) AS fraud,
  (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(*) AS fraud_share,
  sum(amount::DECIMAL(38,6))::DOUBLE AS amount_sum,
  coalesce(sum(amount::DECIMAL(38,6)) FILTER (WHERE isFraud = 1), 0)::DOUBLE AS fraud_amount_sum
FROM valid GROUP BY "timestamp", type
"""

CATEGORY_PROFILE_SQL = """
WITH rec AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT type, count(*) AS records, count(*) FILTER (WHERE isFraud = 1) AS fraud,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount, min(amount) AS min_amount, max(amount) AS max_amount,
  upper(trim(type)) AS canonical
FROM rec GROUP BY type
"""

MULE_RECEIVERS_SQL = f"""
WITH {VALID_RECORDS_CTE},
per AS (
  SELECT nameDest, count(DISTINCT nameOrig) FILTER (WHERE isFraud = 1) AS fraud_senders,
    count(*) FILTER (WHERE isFraud = 1) AS fraud_records,
    coalesce(sum(amount::DECIMAL(38,6)) FILTER (WHERE isFraud = 1), 0)::DOUBLE AS fraud_amount,
    count(*) AS records
  FROM valid GROUP BY nameDest)
SELECT (row_number() OVER (ORDER BY fraud_senders DESC, fraud_amount DESC, nameDest))::INT AS rank,
  nameDest, fraud_senders, fraud_records, fraud_amount, records
FROM per WHERE fraud_senders > 0
ORDER BY rank LIMIT 20
"""

TOP_SENDERS_SQL = f"""
WITH {VALID_RECORDS_CTE},
per AS (SELECT nameOrig, count(*) AS records, sum(amount::DECIMAL(38,6))::DOUBLE AS amount_sum,
          min(step) AS first_step, max(step) AS last_step FROM valid GROUP BY nameOrig)
SELECT (row_number() OVER (ORDER BY records DESC, nameOrig))::INT AS rank, nameOrig, records,
  records::DOUBLE / (SELECT count(*) FROM valid) AS share, amount_sum, first_step, last_step
FROM per ORDER BY rank LIMIT 10
"""

AMOUNT_QUANTILES_BY_TYPE_SQL = f"""
WITH {VALID_RECORDS_CTE},
r AS (SELECT type, isFraud, amount, row_number() OVER (PARTITION BY type, isFraud ORDER BY amount, seq) AS pos,
        count(*) OVER (PARTITION BY type, isFraud) AS records FROM valid),
l AS (SELECT unnest([0.5, 0.9, 0.99, 1.0]::DOUBLE[]) AS level)
SELECT r.type, r.isFraud, l.level, r.records, r.amount AS value
FROM r JOIN l ON r.pos = ceil(l.level * r.records)
"""

BUSIEST_24H_WINDOWS_SQL = f"""
WITH {VALID_RECORDS_CTE},
f AS (
  SELECT nameOrig, amount, count(amount) OVER w AS c,
    coalesce(sum(amount::DECIMAL(38,6)) OVER w, 0)::DOUBLE AS s
  FROM valid
  WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
p AS (SELECT nameOrig, max(c + 1) AS peak_count, max(s + amount) AS peak_amount FROM f GROUP BY nameOrig)
SELECT (row_number() OVER (ORDER BY peak_count DESC, peak_amount DESC, nameOrig))::INT AS rank,
  nameOrig, peak_count, peak_amount
FROM p ORDER BY rank LIMIT 20
"""

FRAUD_RATE_BY_ACTIVITY_SQL = f"""
WITH {VALID_RECORDS_CTE},
f AS (
  SELECT is_fraud, count(amount) OVER w AS c, coalesce(sum(amount::DECIMAL(38,6)) OVER w, 0) AS s
  FROM splits WHERE split <> 'streaming'
  WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT CASE WHEN c < 5 THEN c::VARCHAR ELSE '5+' END AS bucket, count(*) AS records,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_share,
  sum(s)::DOUBLE / count(*) AS mean_amount_sum_24h
FROM f GROUP BY 1
"""

EMBEDDING_COVERAGE_SQL = f"""
WITH {VALID_RECORDS_CTE},
e AS (SELECT DISTINCT account_id FROM account_embeddings),
f AS (SELECT split, nameOrig IN (SELECT account_id FROM e) AS s, nameDest IN (SELECT account_id FROM e) AS r FROM splits)
SELECT split, count(*) AS records, count(*) FILTER (WHERE s) AS sender_covered,
  count(*) FILTER (WHERE r) AS receiver_covered, count(*) FILTER (WHERE s AND r) AS both_covered,
  (count(*) FILTER (WHERE s))::DOUBLE / count(*) AS sender_share,
  (count(*) FILTER (WHERE r))::DOUBLE / count(*) AS receiver_share
FROM f GROUP BY split
"""

RULE_FLAG_CONFUSION_SQL = """
WITH rec AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY seq) = 1),
c AS (SELECT type,
  count(*) FILTER (WHERE isFlaggedFraud <> 1 AND isFraud <> 1) AS tn,
  count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud <> 1) AS fp,
  count(*) FILTER (WHERE isFlaggedFraud <> 1 AND isFraud = 1) AS fn,
  count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS tp FROM rec GROUP BY type)
SELECT type, tn, fp, fn, tp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
FROM c
"""

BALANCE_MISMATCH_PROFILE_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT type, count(*) AS records,
  count(*) FILTER (WHERE abs(oldbalanceOrg - amount - newbalanceOrig) > 0.01) AS sender_mismatch,
  count(*) FILTER (WHERE abs(oldbalanceDest + amount - newbalanceDest) > 0.01) AS receiver_mismatch,
  count(*) FILTER (WHERE oldbalanceOrg > 0 AND newbalanceOrig = 0) AS emptied_sender,
  count(*) FILTER (WHERE oldbalanceOrg > 0 AND newbalanceOrig = 0 AND isFraud = 1) AS emptied_fraud,
  count(*) FILTER (WHERE isFraud = 1) AS fraud,
  CASE WHEN count(*) FILTER (WHERE isFraud = 1) = 0 THEN 0.0
       ELSE (count(*) FILTER (WHERE oldbalanceOrg > 0 AND newbalanceOrig = 0 AND isFraud = 1))::DOUBLE
            / count(*) FILTER (WHERE isFraud = 1) END AS fraud_emptying_share
FROM valid GROUP BY type
"""
