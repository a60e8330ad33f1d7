"""Categorical encoding. Nulls map to ``Unknown``, and categories are sorted by code point."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, lit, nullifzero

from ebbline.functions.events import coalesce_unknown
from ebbline.functions.formulas import quote_identifier
from ebbline.operators.joins import join_lookup, union_all
from ebbline.operators.ordering import with_rank
from ebbline.runtime import materialize
from ebbline.schema import UNKNOWN
from ebbline.transforms.columns import category_columns

# Dictionaries up to this size are inlined as literals; larger ones are joined as lookup tables.
MAX_INLINE_CATEGORIES = 256


def _category_or_unknown(column: str) -> Column:
    return expr(coalesce_unknown(quote_identifier(column)))


def _array_position(values: list[str], value: Column) -> Column:
    """Return the 1-based index of ``value`` in ``values``, or 0 if it is not found."""
    return array_position(lit(values).cast("array<string>"), value)


def _distinct_values(column: str, dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        df.select(_category_or_unknown(column).alias("_value")) for df in dfs
    ).distinct()


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that maps each value of a column to its index in the fitted categories."""

    column: str
    dictionary: list[str] | DataFrame
    unseen_code: int

    @classmethod
    def fit(
        cls, column: str, *dfs: DataFrame, inline_limit: int = MAX_INLINE_CATEGORIES
    ) -> "CategoryCodes":
        """Fit on ``dfs``. Unseen values map to ``Unknown`` if present, else the next free index."""
        distinct_df = _distinct_values(column, dfs)
        categories = sorted(value for (value,) in distinct_df.take(inline_limit + 1))
        if len(categories) <= inline_limit:
            return cls(
                column,
                categories,
                categories.index(UNKNOWN) if UNKNOWN in categories else len(categories),
            )
        ranked_df = with_rank(distinct_df, ["_value"])
        lookup_df = materialize(
            ranked_df.selectExpr("_value", "int(rank - 1) AS _code")
        )
        unseen_code_expr = (
            f"coalesce(max(IF(_value = {UNKNOWN!r}, _code, NULL)), count(*))"
        )
        return cls(column, lookup_df, lookup_df.selectExpr(unseen_code_expr).first()[0])

    def apply(self, df: DataFrame, into: str | None = None) -> DataFrame:
        """Replace the column with its codes, or write them to the column named by ``into``."""
        category = _category_or_unknown(self.column)
        if isinstance(self.dictionary, DataFrame):
            keyed_df = df.withColumn("_value", category)
            encoded_df = join_lookup(keyed_df, self.dictionary, ["_value"], "left")
        else:
            encoded_df = df.withColumn(
                "_code", nullifzero(_array_position(self.dictionary, category)) - 1
            )
        code = expr(f"int(coalesce(_code, {self.unseen_code}))")
        result = encoded_df.withColumn(into or self.column, code)
        return result.select(*dict.fromkeys([*df.columns, into or self.column]))


def encode_categories(
    *dfs: DataFrame, fit_on: Sequence[DataFrame] = ()
) -> list[DataFrame]:
    """Ordinal-encode the string features, fitting on ``fit_on`` if given, otherwise on ``dfs``."""
    encoded_dfs = list(dfs)
    for column in category_columns(dfs[0]):
        encoder = CategoryCodes.fit(column, *(fit_on or dfs))
        encoded_dfs = [encoder.apply(df) for df in encoded_dfs]
    return encoded_dfs


def fit_and_encode_categories(df: DataFrame) -> DataFrame:
    """Fit ordinal encoders on the string features of ``df`` and return the encoded DataFrame."""
    return encode_categories(df)[0]


@dataclass(frozen=True)
class Indicators:
    """One-hot encoder for a column. The first category is redundant and is dropped."""

    codes: CategoryCodes
    size: int

    @classmethod
    def fit(cls, column: str, train_df: DataFrame) -> "Indicators":
        """Fit the categories with no cardinality limit. Unseen values encode as all zeros."""
        codes = replace(CategoryCodes.fit(column, train_df), unseen_code=0)
        categories = codes.dictionary
        num_categories = (
            categories.count() if isinstance(categories, DataFrame) else len(categories)
        )
        return cls(codes, max(num_categories - 1, 0))

    def names(self) -> list[str]:
        """Return the one-hot feature names in vector order."""
        categories = self.codes.dictionary
        if isinstance(categories, DataFrame):
            categories = categories.orderBy("_code").toArrow()["_value"].to_pylist()
        return [f"{self.codes.column}_{category}" for category in categories[1:]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the column with a sparse one-hot vector. Requires ``size > 0``."""
        # MLlib drops the last category, so rotate the first category to the last index.
        rotated_index = expr(f"pmod(_place - 1, {self.size + 1})")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.size + 1}}
        indexed_df = self.codes.apply(df, "_place").drop(self.codes.column)
        rotated_df = indexed_df.withColumn(
            "_place", rotated_index.alias("_place", metadata=metadata)
        )
        encoder = OneHotEncoder(inputCol="_place", outputCol=self.codes.column)
        return encoder.fit(rotated_df).transform(rotated_df).drop("_place")
