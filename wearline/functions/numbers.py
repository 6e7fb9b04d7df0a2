"""SQL arithmetic expressions that handle null, NaN, infinity and division by zero."""

from __future__ import annotations

from collections.abc import Sequence

INFINITY = "double('inf')"


def double(value: float) -> str:
    """Format a number as an exact double literal. Spark parses bare decimals as DECIMAL."""
    return f"double('{float(value)!r}')"


def finite(value: str) -> str:
    """Test whether a value is finite; null for null input. Spark sorts NaN above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or(value: str, default: float) -> str:
    return f"if({finite(value)}, {value}, {double(default)})"


def total(terms: Sequence[str]) -> str:
    """Sum double expressions, nested as a balanced tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def all_finite(values: Sequence[str]) -> str:
    """Build a predicate that is true if every value is finite, otherwise false or null."""
    return f"({' AND '.join(map(finite, values))})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Compute `numerator / denominator`, or 0 if the denominator is zero or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def detrended_stddev(value: str, position: str) -> str:
    """Build an aggregate for the population standard deviation around the least-squares line."""
    explained_variance = f"pow(covar_pop({value}, {position}), 2) / var_pop({position})"
    return f"if(count({value}) > 2, sqrt(greatest(var_pop({value}) - {explained_variance}, 0D)), 0D)"
