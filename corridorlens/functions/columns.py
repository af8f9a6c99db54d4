"""Column names and schemas of the raw log and the transfer fact table."""

from pyspark.sql import types as T

# The twelve text columns every raw snapshot must carry, in their usual order.
RAW_TEXT_COLUMNS = (
    "transaction_id",
    "send_country",
    "receive_country",
    "currency_pair",
    "payout_method",
    "delivery_speed_label",
    "amount_usd",
    "status",
    "initiated_at",
    "authorized_at",
    "in_transit_at",
    "completed_at",
)

# Category columns that are trimmed and bucketed as 'unknown' when blank.
CATEGORY_COLUMNS = (
    "send_country",
    "receive_country",
    "currency_pair",
    "payout_method",
    "delivery_speed_label",
    "status",
)

# Lifecycle stage times, in lifecycle order.
STAGE_COLUMNS = ("initiated_at", "authorized_at", "in_transit_at", "completed_at")

# A lane is a corridor and a payout method.
LANE = ("corridor", "payout_method")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("send_country", T.StringType(), False),
        T.StructField("receive_country", T.StringType(), False),
        T.StructField("currency_pair", T.StringType(), False),
        T.StructField("payout_method", T.StringType(), False),
        T.StructField("delivery_speed_label", T.StringType(), False),
        T.StructField("amount_usd", T.DoubleType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("initiated_at", T.TimestampNTZType(), True),
        T.StructField("authorized_at", T.TimestampNTZType(), True),
        T.StructField("in_transit_at", T.TimestampNTZType(), True),
        T.StructField("completed_at", T.TimestampNTZType(), True),
        T.StructField("amount_is_valid", T.BooleanType(), False),
        T.StructField("timestamps_consistent", T.BooleanType(), False),
        T.StructField("corridor", T.StringType(), False),
        T.StructField("is_completed", T.BooleanType(), False),
        T.StructField("is_failed", T.BooleanType(), False),
        T.StructField("is_dropped_off", T.BooleanType(), False),
        T.StructField("time_to_completion_hours", T.DoubleType(), True),
        T.StructField("lifecycle_stage", T.StringType(), False),
        T.StructField("initiated_date", T.DateType(), True),
    ]
)

# The 21 columns of a fact table, in output order.
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
