"""Defaults shared by the jobs.  Every job takes these as keyword arguments."""

from __future__ import annotations

# Event time of step 0; a record's event time is this plus `step` hours.
BASE_TIME = "2024-01-01 00:00:00"

# Fraction of records that goes to the earlier side of each chronological cut.
TRAIN_FRACTION = 0.8

# Length of the trailing window of the rolling features, in hours.
WINDOW_HOURS = 24

# Decision threshold of the served model.
DECISION_THRESHOLD = 0.95

# Thresholds evaluated by the sweep.
SWEEP_THRESHOLDS = (0.5, 0.7, 0.8, 0.9, 0.95)

# A challenger must beat the champion's AUC-PR by more than this margin.
PROMOTION_MARGIN = 0.01

# Registered model names.
TABULAR_MODEL = "txn-risk-tabular"
GRAPH_MODEL = "txn-risk-graph"

# Embedding width and neighbour sampling fan-out of the graph model.
EMBEDDING_DIM = 64
FANOUT = (15, 10)

# The categories that the served scorer and drift baseline carry as columns.
SERVED_CATEGORIES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Numeric feature columns of the tabular model, in model order.
NUMERIC_FEATURES = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "txn_count_24h",
    "amount_sum_24h",
)

# The four balance columns.  Note the "Org" / "Orig" spelling of the source.
BALANCES = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
