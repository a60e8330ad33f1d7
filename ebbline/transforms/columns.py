"""Feature column selection and train/test schema alignment."""

from pyspark.sql import DataFrame

from ebbline.functions.formulas import derive_columns
from ebbline.runtime import create_local_dataframe
from ebbline.schema import UNKNOWN

# ID, label and grouping columns, which must never be used as model inputs.
NON_FEATURE_COLUMNS = ("user_id", "slice", "churn", "split", "part", "fold")


def feature_columns(frame: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in frame.columns if name not in NON_FEATURE_COLUMNS]


def category_columns(frame: DataFrame) -> list[str]:
    """Return the names of the string feature columns."""
    return [
        name
        for name, dtype in frame.dtypes
        if dtype == "string" and name not in NON_FEATURE_COLUMNS
    ]


def numeric_columns(frame: DataFrame) -> list[str]:
    """Return the names of the non-string feature columns."""
    return [
        name
        for name, dtype in frame.dtypes
        if dtype != "string" and name not in NON_FEATURE_COLUMNS
    ]


def one_sided_columns(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return each feature present in only one DataFrame, along with the split that contains it."""
    rows = [
        (name, split)
        for split, df, other_df in (
            ("train", train_df, test_df),
            ("test", test_df, train_df),
        )
        for name in feature_columns(df)
        if name not in other_df.columns
    ]
    return create_local_dataframe(
        train_df.sparkSession, rows, {"feature": "string", "only_in": "string"}
    )


def align_columns(
    train_df: DataFrame, test_df: DataFrame, common_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the same feature columns in the same order.

    Missing features are filled with 0 (``Unknown`` for strings). With ``common_only``, features
    missing from either DataFrame are dropped instead.
    """
    dtypes = dict(test_df.dtypes) | dict(train_df.dtypes)
    features = list(dict.fromkeys(feature_columns(train_df) + feature_columns(test_df)))
    if common_only:
        features = [
            name
            for name in features
            if name in train_df.columns and name in test_df.columns
        ]

    def align_schema(frame: DataFrame) -> DataFrame:
        default_exprs = {
            name: (
                repr(UNKNOWN)
                if dtypes[name] == "string"
                else f"CAST(0 AS {dtypes[name]})"
            )
            for name in features
            if name not in frame.columns
        }
        passthrough_columns = [
            name for name in frame.columns if name in NON_FEATURE_COLUMNS
        ]
        return derive_columns(frame, default_exprs).select(
            *passthrough_columns, *features
        )

    return align_schema(train_df), align_schema(test_df)
