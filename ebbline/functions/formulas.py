"""Helpers for formulas: named SQL expressions that define features and fitted transforms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Formulas = Mapping[str, str]


def quote_identifier(name: str) -> str:
    """Quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a full-precision double literal. SQL would parse a bare ``0.1`` as a decimal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if either is null or the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def clip(value: str, low: float | None = None, high: float | None = None) -> str:
    """Clip a value to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    cases = [
        f"WHEN {value} {operator} {number(bound)} THEN {number(bound)}"
        for operator, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return f"CASE {' '.join(cases)} ELSE {value} END" if cases else f"double({value})"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def to_aliased_columns(formulas: Formulas) -> list[Column]:
    """Convert each formula to a column aliased with its name."""
    return [
        expr(f"{formula} AS {quote_identifier(name)}")
        for name, formula in formulas.items()
    ]


def derive_columns(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Add one column per formula, replacing any existing column of the same name."""
    return df.withColumns({name: expr(formula) for name, formula in formulas.items()})


def summarize(df: DataFrame, keys: Sequence[str], formulas: Formulas) -> DataFrame:
    """Group by ``keys`` and compute one column per aggregate formula."""
    return df.groupBy(*keys).agg(*to_aliased_columns(formulas))
