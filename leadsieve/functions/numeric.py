"""SQL expressions for null-safe and zero-safe arithmetic, binning and binary search."""

from collections.abc import Mapping, Sequence

from leadsieve.functions.expressions import case_when, literal


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def total(number: str) -> str:
    """Sum a column, returning 0 instead of null when there are no values."""
    return f"coalesce(sum({number}), 0)"


def at_least_zero(number: str) -> str:
    """Replace negative numbers with 0. Unlike ``greatest``, this preserves nulls."""
    return f"IF({number} < 0, 0, {number})"


def days_between(start_date: str, end_date: str) -> str:
    """Return the signed number of days from ``start_date`` to ``end_date``."""
    return f"bigint(datediff({end_date}, {start_date}))"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Multiply each expression by its weight and sum the products from left to right."""
    return " + ".join(
        f"{literal(float(weight))} * {term}" for term, weight in weights.items()
    )


def sigmoid(logit: str) -> str:
    """Convert a logit to a probability. Extreme logits saturate at 0 or 1."""
    return f"1D / (1D + exp(-({logit})))"


def bin_label(number: str, upper_edges: Mapping[str, int]) -> str:
    """Return the label of the first bin whose upper edge is at least ``number``; null below 0 or above the last edge."""
    bins = [
        (f"{number} <= {edge}", literal(label)) for label, edge in upper_edges.items()
    ]
    return case_when([(f"{number} < 0", "NULL"), *bins])


def round_half_up(number: str, places: int) -> str:
    """Round half up to ``places`` decimals. Several times faster than ``round``, but only for moderate magnitudes."""
    return f"floor(({number}) * 1e{places} + 0.5D) / 1e{places}"


def constant_array(items: Sequence[str], item_type: str) -> str:
    """Build an array from JSON-encoded values, using a single literal."""
    return f"from_json({literal('[' + ','.join(items) + ']')}, {literal(f'array<{item_type}>')})"


def binary_search_columns(
    name: str, sorted_items: Sequence[str], item_type: str, value: str
) -> dict[str, str]:
    """Build column expressions whose last column, ``name``, counts the JSON items less than or equal to ``value``.

    This is an unrolled binary search over items in ascending order, with one column per step holding only that
    step's possible pivots. Unlike a loop in a higher-order function, it supports code generation.
    """
    steps, position = {}, "0"
    for bit in reversed(range(len(sorted_items).bit_length())):
        pivots = constant_array(sorted_items[(1 << bit) - 1 :: 2 << bit], item_type)
        steps[f"{name}_{bit}"] = (
            f"2 * {position} + IF(get({pivots}, {position}) <= {value}, 1, 0)"
        )
        position = f"{name}_{bit}"
    return {**steps, name: position}
