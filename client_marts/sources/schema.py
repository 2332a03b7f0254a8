"""Declared schemas of the inputs and the check that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Columns of each input with their published types.  ``required`` columns are
# the ones some mart or analysis reads; a missing one stops the run.
INPUT_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "client_revenue": [
        ("client_id", T.LongType()),
        ("account_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("product_id", T.IntegerType()),
        ("revenue", MONEY),
        ("loaded_at", T.TimestampType()),
    ],
    "product_dict": [
        ("product_id", T.IntegerType()),
        ("product_name", T.StringType()),
        ("product_line", T.StringType()),
    ],
    "scores": [
        ("client_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("sample_id", T.IntegerType()),
        ("model_id", T.IntegerType()),
        ("score", T.DoubleType()),
        ("flag", T.IntegerType()),
    ],
    "segmentation": [
        ("client_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("seg_id", T.IntegerType()),
        ("cluster_id", T.IntegerType()),
    ],
    "business_segment": [
        ("client_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("business_segment_id", T.IntegerType()),
    ],
    "clv_projection": [
        ("client_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("observation_type", T.StringType()),
        ("micro_segment_id", T.IntegerType()),
        ("current_clv", MONEY),
    ],
    "client_address": [
        ("client_id", T.LongType()),
        ("state_id", T.IntegerType()),
        ("zip_id", T.IntegerType()),
        ("address_line", T.StringType()),
        ("updated_at", T.TimestampType()),
    ],
    "transition_matrix": [
        ("campaign_id", T.LongType()),
        ("cohort_from", T.IntegerType()),
        ("cohort_to", T.IntegerType()),
        ("probability_before", T.DecimalType(9, 6)),
        ("probability_after", T.DecimalType(9, 6)),
    ],
    "clv_drivers": [
        ("client_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("monthly_margin", T.DecimalType(18, 8)),
        ("retention_rate", T.DecimalType(5, 4)),
    ],
    "client_activity": [
        ("client_id", T.LongType()),
        ("reporting_date", T.DateType()),
        ("app_logins", T.IntegerType()),
        ("card_payments", T.IntegerType()),
        ("transfers", T.IntegerType()),
        ("cash_withdrawals", T.IntegerType()),
        ("branch_visits", T.IntegerType()),
        ("complaints", T.IntegerType()),
        ("average_balance", MONEY),
    ],
}

# Columns that may be absent without stopping a run: nothing reads them for the
# marts, so their absence only disables the analyses that use them.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "client_revenue": {"account_id", "loaded_at"},
    "product_dict": {"product_name", "product_line"},
    "client_address": {"address_line", "updated_at"},
    "transition_matrix": {"campaign_id", "probability_after"},
}

#: The inputs of the models behind the marts' own inputs; the monthly run doesn't read them.
MODEL_TABLES = ("clv_drivers", "client_activity")
INPUT_TABLES = tuple(name for name in INPUT_SCHEMAS if name not in MODEL_TABLES)


class InputSchemaError(ValueError):
    """Raised when an input lacks a required column or has an unreadable type."""

    def __init__(self, table: str, column: str, reason: str):
        super().__init__(f"input table '{table}', column '{column}': {reason}")
        self.table = table
        self.column = column


def schema_of(table: str) -> T.StructType:
    """The declared schema of an input table as a StructType."""
    return T.StructType([T.StructField(c, t, True) for c, t in INPUT_SCHEMAS[table]])


def _castable(source: T.DataType, target: T.DataType) -> bool:
    """Whether a stored type can be read as the declared one without loss of meaning."""
    if source == target:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(target, (T.IntegerType, T.LongType)):
        return isinstance(source, numeric) or isinstance(source, T.DecimalType) and source.scale == 0
    if isinstance(target, T.DecimalType):
        return isinstance(source, numeric) or isinstance(source, T.DecimalType) and source.scale <= target.scale
    if isinstance(target, T.DoubleType):
        return isinstance(source, (*numeric, T.DecimalType, T.FloatType, T.DoubleType))
    if isinstance(target, T.DateType):
        return isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType))
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType))
    if isinstance(target, T.StringType):
        return isinstance(source, T.StringType)
    return False


def conform(df: DataFrame, table: str, keep_extra: bool = False) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and cast to it.

    Missing required columns or unreadable types raise ``InputSchemaError``
    naming the table and column.  Extra columns are dropped unless
    ``keep_extra``; optional columns that are absent stay absent.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    optional = OPTIONAL_COLUMNS.get(table, set())
    exprs = []
    for name, dtype in INPUT_SCHEMAS[table]:
        if name not in present:
            if name in optional:
                continue
            raise InputSchemaError(table, name, "required column is missing")
        if not _castable(present[name], dtype):
            raise InputSchemaError(
                table, name, f"stored type {present[name].simpleString()} cannot be read "
                f"as {dtype.simpleString()}")
        col = F.col(name)
        exprs.append((col if present[name] == dtype else col.cast(dtype)).alias(name))
    if keep_extra:
        declared = {c for c, _ in INPUT_SCHEMAS[table]}
        exprs.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*exprs)
