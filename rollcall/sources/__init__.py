"""Declared schemas, readers and partitioned table storage."""

from rollcall.sources.schemas import (
    ACCOUNT_SCHEMA,
    CHURN_LABEL_SCHEMA,
    EVENT_SCHEMA,
    HISTORY_SEED_SCHEMA,
)
from rollcall.sources.readers import read_accounts, read_churn_labels, read_events, read_history, read_table

__all__ = [
    "ACCOUNT_SCHEMA",
    "CHURN_LABEL_SCHEMA",
    "EVENT_SCHEMA",
    "HISTORY_SEED_SCHEMA",
    "read_accounts",
    "read_churn_labels",
    "read_events",
    "read_history",
    "read_table",
]
