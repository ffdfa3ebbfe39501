"""Readers for the input tables, each with its declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollcall.sources.schemas import ACCOUNT_SCHEMA, CHURN_LABEL_SCHEMA, EVENT_SCHEMA, HISTORY_SEED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "activity_events"), EVENT_SCHEMA)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "history_seed"), HISTORY_SEED_SCHEMA)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "user_accounts"), ACCOUNT_SCHEMA)


def read_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "churn_labels"), CHURN_LABEL_SCHEMA)
