"""Check definitions: conform a declared table to the fixed schema and tag
each row valid or rejected with a reason."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import is_blank
from vigil.session import now_utc
from vigil.sources.schemas import CHECK_TYPES, CONSISTENCY, DEFINITION_FIELDS, FRESHNESS, UNIQUENESS

# Declared defaults of the definitions table; they fill absent columns only.
DEFAULT_THRESHOLD_DIFF = 0.05
DEFAULT_IS_ACTIVE = True

# Rejection reasons, in the order they are tested.
MISSING_REQUIRED = "missing_required"
DUPLICATE_ID = "duplicate_id"
UNSUPPORTED_TYPE = "unsupported_type"
MISSING_COLUMNS_KEY = "missing_columns_key"
MISSING_SLA = "missing_sla"
MISSING_QUERY = "missing_query"


def load_definitions(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Conform a user-declared table of checks to the 19-column schema.

    Present columns are cast and keep their values, NULLs included. Absent
    columns take the declared default: ``threshold_diff`` 0.05, ``is_active``
    true, ``created_at`` and ``updated_at`` the load time (``as_of``); any
    other absent column is NULL.
    """
    clock = as_of or now_utc()
    present = {c.lower(): c for c in df.columns}
    defaults = {
        "threshold_diff": F.lit(DEFAULT_THRESHOLD_DIFF),
        "is_active": F.lit(DEFAULT_IS_ACTIVE),
        "created_at": F.lit(clock),
        "updated_at": F.lit(clock),
    }
    cols = []
    for name, dtype in DEFINITION_FIELDS:
        if name in present:
            value = F.col(f"`{present[name]}`")
        else:
            value = defaults.get(name, F.lit(None))
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)


def is_active(c=None):
    """A definition runs unless ``is_active`` is false; NULL counts as active."""
    return F.coalesce(c if c is not None else F.col("is_active"), F.lit(True))


def rejection_reason(id_count=None):
    """The first failing rule of a definition row, NULL when valid."""
    check_type = F.col("check_type")
    id_count = id_count if id_count is not None else F.col("__id_count")
    missing = (
        F.col("check_id").isNull()
        | F.col("check_name").isNull()
        | check_type.isNull()
        | F.col("schedule").isNull()
        | (
            ~check_type.eqNullSafe(F.lit(CONSISTENCY))
            & (F.col("target_schema").isNull() | F.col("target_table").isNull())
        )
    )
    keyed = check_type.isin(FRESHNESS, UNIQUENESS)
    return (
        F.when(missing, F.lit(MISSING_REQUIRED))
        .when(id_count > 1, F.lit(DUPLICATE_ID))
        .when(~check_type.isin(*CHECK_TYPES), F.lit(UNSUPPORTED_TYPE))
        .when(keyed & is_blank(F.col("columns_key")), F.lit(MISSING_COLUMNS_KEY))
        .when(
            (check_type == FRESHNESS) & (F.col("reference_value").isNull() | (F.col("reference_value") < 0)),
            F.lit(MISSING_SLA),
        )
        .when(
            (check_type == CONSISTENCY)
            & (is_blank(F.col("consistency_source_query")) | is_blank(F.col("consistency_target_query"))),
            F.lit(MISSING_QUERY),
        )
    )


def validate_definitions(defs: DataFrame) -> DataFrame:
    """The definitions plus ``reason``: NULL when valid, else the first rule
    that fails (missing_required, duplicate_id, unsupported_type,
    missing_columns_key, missing_sla, missing_query). Validity ignores
    ``is_active`` and whether the target table exists."""
    # A grouped count joined back (not a window over check_id), so an id
    # repeated on many rows is counted with partial aggregation.
    counts = defs.groupBy("check_id").agg(F.count(F.lit(1)).alias("__id_count"))
    counted = defs.join(counts, defs["check_id"].eqNullSafe(counts["check_id"]), "left").drop(counts["check_id"])
    return counted.withColumn("reason", rejection_reason()).drop("__id_count").select(*defs.columns, "reason")


def runnable(validated: DataFrame) -> DataFrame:
    """Valid and active definitions."""
    return validated.where(F.col("reason").isNull() & is_active())
