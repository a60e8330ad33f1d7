"""Parquet readers that enforce a declared schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ebbline import schema
from ebbline.functions.clock import EPOCH, from_epoch_millis, add_micros
from ebbline.functions.events import parse_account_id
from ebbline.functions.formulas import derive_columns

# Maps click-log export column names to event log column names.
_EXPORT_COLUMN_MAPPING = {"userId": "user_id", "sessionId": "session_id", "time": "ts"}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its schema."""


def require_columns(actual: Iterable[str], required: Iterable[str], path: str) -> None:
    """Raise if required columns are missing, since Spark would silently read them as nulls."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")


def read_table(
    spark: SparkSession, path: str, column_types: schema.ColumnTypes
) -> DataFrame:
    """Read a Parquet table with exactly the given columns and types."""
    require_columns(spark.read.parquet(path).columns, column_types, path)
    return spark.read.schema(schema.to_ddl(column_types)).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log."""
    return read_table(spark, path, schema.LOG)


def read_features(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read ``user_id``, the available lifetime features and, if ``labelled``, ``churn``."""
    columns = spark.read.parquet(path).columns
    features = {
        name: dtype
        for name, dtype in schema.LIFETIME_FEATURES.items()
        if name in columns
    }
    column_types = {
        "user_id": "bigint",
        **features,
        **({"churn": "int"} if labelled else {}),
    }
    require_columns(columns, column_types, path)
    return spark.read.schema(schema.to_ddl(column_types)).parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a click-log export (``userId``, ``sessionId``, ``time``, no event IDs) as an event log.

    IDs may be strings, and times may be timestamps or epoch milliseconds. Event IDs are generated
    in read order, so events with equal timestamps keep their order within a file. Write the result
    to make the IDs stable.
    """
    export = spark.read.parquet(path)
    columns = [*_EXPORT_COLUMN_MAPPING, "registration", *schema.EVENT_DETAILS]
    require_columns(export.columns, columns, path)
    renamed = export.select(*columns).withColumnsRenamed(_EXPORT_COLUMN_MAPPING)
    dtypes = dict(renamed.dtypes)
    conversions = {
        "event_id": "monotonically_increasing_id()",
        "user_id": parse_account_id("string(user_id)"),
        **{name: _as_utc(name, dtypes[name]) for name in ("ts", "registration")},
    }
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.LOG.items()
    ]
    return derive_columns(renamed, conversions).selectExpr(*cast_exprs)


def _as_utc(column: str, dtype: str) -> str:
    if dtype == "timestamp":
        return add_micros(EPOCH, f"unix_micros({column})")
    return from_epoch_millis(column) if dtype in ("bigint", "double") else column
