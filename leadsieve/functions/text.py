"""SQL expressions for trimming strings, building match keys and formatting numbers."""

from leadsieve.functions.expressions import literal

UNKNOWN = "Unknown"

# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))

MIN_PHONE_DIGITS = 7


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` would leave tabs and no-break spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def normalize_label(text: str) -> str:
    """Trim and lowercase a label for comparison."""
    return f"lower({trimmed(text)})"


def label_or_unknown(text: str) -> str:
    """Trim a label, replacing null or blank values with ``Unknown``."""
    return f"coalesce(nullif({trimmed(text)}, ''), {literal(UNKNOWN)})"


def company_key(name: str) -> str:
    """Normalize a company name to a join key of a-z, 0-9 and single spaces. Null becomes an empty string."""
    cleaned = rf"regexp_replace({normalize_label(name)}, r'[^a-z0-9\p{{IsWhite_Space}}]+', '')"
    return rf"coalesce(regexp_replace({cleaned}, r'\p{{IsWhite_Space}}+', ' '), '')"


def spelling_key(label: str) -> str:
    """Build a key that groups spelling variants of a label, keeping only lowercased Unicode letters and digits."""
    return rf"regexp_replace(lower({label}), r'[^\p{{L}}\p{{N}}]+', '')"


def email_key(email: str) -> str:
    """Normalize an email address for matching, or return null for a placeholder without ``@``."""
    return f"IF(contains({email}, '@'), {normalize_label(email)}, NULL)"


def phone_key(phone: str) -> str:
    """Extract the digits of a phone number, or return null if there are too few for a reliable match."""
    digits = f"regexp_replace({phone}, '[^0-9]+', '')"
    return f"IF(length({digits}) >= {MIN_PHONE_DIGITS}, {digits}, NULL)"


def fixed_decimals(number: str, places: int) -> str:
    """Format a number in fixed-point notation with exactly ``places`` decimals, rounding half away from zero."""
    return f"format_string('%.{places}f', double({number}))"


def short_decimals(number: str, places: int) -> str:
    """Format a number in fixed-point notation with up to ``places`` decimals and no trailing zeros, preserving nulls."""
    stripped = rf"regexp_replace({fixed_decimals(number, places)}, r'\.?0{{1,{places}}}\z', '')"
    return rf"IF({number} IS NULL, NULL, regexp_replace({stripped}, r'\A-0\z', '0'))"
