"""Fixed schemas of the control tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The definitions table: one declared check per row.
DEFINITION_FIELDS: list[tuple[str, T.DataType]] = [
    ("check_id", T.StringType()),
    ("check_name", T.StringType()),
    ("check_type", T.StringType()),
    ("target_schema", T.StringType()),
    ("target_table", T.StringType()),
    ("source_schema", T.StringType()),
    ("source_table", T.StringType()),
    ("columns_key", T.StringType()),
    ("reference_value", T.LongType()),
    ("consistency_source_query", T.StringType()),
    ("consistency_target_query", T.StringType()),
    ("threshold_diff", T.DoubleType()),
    ("where_clause", T.StringType()),
    ("schedule", T.StringType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("created_by", T.StringType()),
    ("updated_by", T.StringType()),
]
DEFINITION_COLUMNS = [n for n, _ in DEFINITION_FIELDS]
DEFINITION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DEFINITION_FIELDS])

# The change feed on the definitions: commit order, action and update flag
# around the definition columns.
CHANGE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True)]
    + list(DEFINITION_SCHEMA.fields)
    + [
        T.StructField("action", T.StringType(), True),
        T.StructField("is_update", T.BooleanType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
    ]
)

# The results history: one verdict per check run. details is a JSON object.
RESULT_FIELDS: list[tuple[str, T.DataType]] = [
    ("check_id", T.StringType()),
    ("check_name", T.StringType()),
    ("check_type", T.StringType()),
    ("result", T.StringType()),
    ("details", T.StringType()),
    ("executed_at", T.TimestampType()),
]
RESULT_COLUMNS = [n for n, _ in RESULT_FIELDS]
RESULT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RESULT_FIELDS])

# Supported check types, matched exactly (case and padding count).
FRESHNESS, UNIQUENESS, CONSISTENCY = "FRESHNESS", "UNIQUENESS", "CONSISTENCY"
CHECK_TYPES = (FRESHNESS, UNIQUENESS, CONSISTENCY)

# Actions a change row may carry.
INSERT, DELETE = "INSERT", "DELETE"

# The loader's landed rows, declared for streaming reads.
LANDED_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_ref", T.StringType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
