"""SQL expressions for parsing CSV records whose field count is not known in advance.

``from_csv`` needs one schema for all rows and hides malformed quoting, so uploads are split with regexes. A quote
opens a field only as its first character, a doubled quote inside is an escaped quote, and text after the closing
quote is kept. All quantifiers are possessive, so the patterns run in linear time and constant stack space.
"""

from leadsieve.functions.expressions import case_when

QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+'

# A field whose closing quote, if any, either ends the field or is on the same line as the opening quote.
WELL_FORMED_FIELD = (
    rf'(?>"{QUOTED_TEXT}"(?=,|\z)|"(?:[^"\r\n]++|"")*+"[^,]*+|(?!")[^,]*+)'
)
LINE_BREAK = r"\r\n?|\n"

# Match fields up to the first unquoted line break.
SINGLE_LINE_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
RECORD = rf"{SINGLE_LINE_FIELD}(?:,{SINGLE_LINE_FIELD})*+"

# Reason codes for malformed records.
OPEN_QUOTE = "open_quote"
EXTRA_FIELDS = "extra_fields"


def fields(line: str) -> str:
    """Split a record into an array of unquoted fields."""
    unquoted = f"transform({_raw_fields(line)}, _field -> {_unquote('_field')})"
    return f"IF({_has_quote(line)}, {unquoted}, split({line}, ',', -1))"


def field_count(line: str) -> str:
    """Count the fields in a record."""
    return f"size(IF({_has_quote(line)}, {_raw_fields(line)}, split({line}, ',', -1)))"


def has_unclosed_quote(line: str) -> str:
    """Check whether the line ends inside a quoted field."""
    return rf"({_has_quote(line)} AND NOT {line} RLIKE r'\A{FIELD}(?:,{FIELD})*+\z')"


def field_count_or_null(line: str) -> str:
    """Count the fields in a record, or return null if it has an unclosed quote."""
    return f"IF({has_unclosed_quote(line)}, NULL, {field_count(line)})"


def malformed_reason(line: str, max_fields: int) -> str:
    """Return the reason code for a malformed record, or null if it parses into at most ``max_fields`` fields."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    is_valid = rf"IF({_has_quote(line)}, {line} RLIKE r'\A{FIELD}(?:,{FIELD}){{0,{max_fields - 1}}}+\z', {comma_count} < {max_fields})"
    return f"CASE WHEN {is_valid} THEN NULL WHEN {has_unclosed_quote(line)} THEN '{OPEN_QUOTE}' ELSE '{EXTRA_FIELDS}' END"


def has_runaway_quote(text: str) -> str:
    """Check for a stray quote that may have merged lines: one that is unclosed or closes mid-field on a later line."""
    return rf"({_has_quote(text)} AND NOT {text} RLIKE r'\A{WELL_FORMED_FIELD}(?:,{WELL_FORMED_FIELD})*+\z')"


def has_unquoted_line_break(text: str) -> str:
    """Check for a line break outside quotes, which means the text contains more than one record."""
    return rf"((contains({text}, '\n') OR contains({text}, '\r')) AND {text} RLIKE r'\A{RECORD}[\r\n]')"


def split_records(text: str) -> str:
    """Return an array of the records that the reader merged because of a stray quote or mixed line endings."""
    records = rf"regexp_extract_all({text}, r'{RECORD}(?![^\r\n])|[^\r\n]++', 0)"
    split_cases = {
        has_runaway_quote(text): f"split({text}, r'{LINE_BREAK}')",
        has_unquoted_line_break(text): records,
    }
    return f"array_remove({case_when(split_cases.items(), f'array({text})')}, '')"


def _has_quote(line: str) -> str:
    return f"""contains({line}, '"')"""


def _raw_fields(line: str) -> str:
    return f"regexp_extract_all({line} || ',', r'({FIELD}),')"


def _unquote(field: str) -> str:
    pattern = f"""r'(?s)"({QUOTED_TEXT})"(.*)'"""
    unescaped = f"""replace(regexp_extract({field}, {pattern}, 1), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped} || regexp_extract({field}, {pattern}, 2), {field})"""
