"""Declared schemas of the input tables.

Inputs are always read with a declared schema: no inference pass over the
files, and a changed upstream type fails the read instead of silently changing
results.
"""

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("post_id", T.LongType()),
])

HISTORY_SEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("activity_array", T.ArrayType(T.IntegerType())),
    T.StructField("like_array", T.ArrayType(T.IntegerType())),
    T.StructField("comment_array", T.ArrayType(T.IntegerType())),
    T.StructField("share_array", T.ArrayType(T.IntegerType())),
    T.StructField("snapshot_date", T.DateType()),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

CHURN_LABEL_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("label_date", T.DateType()),
    T.StructField("churned", T.IntegerType()),
])
