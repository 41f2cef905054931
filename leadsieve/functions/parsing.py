"""Strict parsers for exported strings. Invalid values become null and never fail the job."""

from leadsieve.functions.expressions import literal_list
from leadsieve.functions.text import trimmed

TRUE_VALUES = ("true", "1", "yes")
FALSE_VALUES = ("false", "0", "no")

# Missing-value markers written by spreadsheets and pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
DATETIME_PATTERN = DATE_PATTERN + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _cast_if_matching(text: str, pattern: str, data_type: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {data_type}), NULL)"


def null_if_missing(text: str) -> str:
    """Replace a value with null if it exactly matches a missing-value marker, without trimming."""
    return f"IF({text} IN ({literal_list(MISSING_MARKERS)}), NULL, {text})"


def is_true(text: str) -> str:
    """Check whether a flag is true, preserving nulls. Cheaper than :func:`to_flag` when invalid can count as false."""
    return f"lower({text}) IN ({literal_list(TRUE_VALUES)})"


def to_flag(text: str) -> str:
    """Parse a case-insensitive boolean flag. A plain cast would also accept ``y``, ``t`` and padding."""
    return f"CASE WHEN {is_true(text)} THEN true WHEN lower({text}) IN ({literal_list(FALSE_VALUES)}) THEN false END"


def to_date(text: str) -> str:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return _cast_if_matching(text, DATE_PATTERN, "DATE")


def to_clock(text: str) -> str:
    """Parse a timestamp without time zone in strict ``YYYY-MM-DDTHH:MM:SS`` format."""
    return _cast_if_matching(text, DATETIME_PATTERN, "TIMESTAMP_NTZ")


def to_number(text: str) -> str:
    """Parse a finite double from a decimal string with optional padding, sign, decimal point and exponent."""
    number = _cast_if_matching(trimmed(text), NUMBER_PATTERN, "DOUBLE")
    # Adding zero normalizes -0.0 to 0.0.
    return f"IF(abs({number}) < double('inf'), {number} + 0D, NULL)"
