"""Normalize dates and times in caller-defined formats to ``YYYY-MM-DD`` and ``YYYY-MM-DDTHH:MM:SS``.

Spark's parser is case-insensitive, accepts years of any length and uses the session time zone, where some local times
do not exist. Values are therefore validated against a strict regex first, and those without a zone are parsed as UTC.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from leadsieve.errors import InputError
from leadsieve.functions.expressions import function_call, literal, named_struct

# Supported Spark datetime pattern fields, each mapped to the regex that its values must match.
FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": "[A-Z][a-z]{2,8}",
    "MMM": "[A-Z][a-z]{2}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"[01]\d|2[0-3]",
    "H": r"[01]?\d|2[0-3]",
    "hh": "0[1-9]|1[0-2]",
    "h": "0?[1-9]|1[0-2]",
    "a": "AM|PM",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "SSS": r"\d{3}",
    "SSSSSS": r"\d{6}",
    "XXX": r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)",
    "XX": r"Z|[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)",
}
FORMAT_TOKEN = re.compile(
    r"(?P<field>([A-Za-z])\2*)|'(?P<quoted>[^']+)'|(?P<plain>[^'\[\]{}#])|."
)

ISO_DATE = "yyyy-MM-dd"
ISO_DATETIME = "yyyy-MM-dd'T'HH:mm:ss"
UTC = "UTC"


@dataclass(frozen=True)
class DateFormat:
    """A named Spark datetime pattern. ``zone`` is the source time zone for values without a UTC offset."""

    name: str
    pattern: str
    zone: str | None = None

    def __post_init__(self) -> None:
        tokens = list(FORMAT_TOKEN.finditer(self.pattern))
        if unsupported := [
            token[0]
            for token in tokens
            if not (
                token["field"] in FIELD_PATTERNS or token["quoted"] or token["plain"]
            )
        ]:
            raise InputError(
                f"The pattern {self.pattern!r} has {unsupported[0]!r}; its fields may be {', '.join(FIELD_PATTERNS)}"
            )
        if (
            not self.name
            or not set("yMd") <= self._letters
            or ("h" in self._letters) != ("a" in self._letters)
        ):
            raise InputError(
                f"The format {self.pattern!r} needs a name, a year, a month and a day, and 'a' with 'h'"
            )

    @classmethod
    def of(cls, spec: "str | DateFormat") -> "DateFormat":
        """A format from text such as ``us=MM/dd/yyyy`` or ``berlin=dd.MM.yyyy HH:mm@Europe/Berlin``."""
        if isinstance(spec, DateFormat):
            return spec
        name, _, rest = spec.partition("=")
        pattern, _, zone = rest.partition("@")
        return cls(name, pattern, zone or None)

    def local_time(self, text: str, target_zone: str | None) -> str:
        """Return SQL that parses ``text`` as a local timestamp or null, converting known zones to ``target_zone`` if set."""
        has_offset = "X" in self._letters
        text_with_offset, pattern = (
            (text, self.pattern)
            if has_offset
            else (f"{text} || ' Z'", f"{self.pattern} XXX")
        )
        if has_offset and not target_zone:
            parsed = f"to_timestamp_ntz({text}, {literal(pattern)})"
            return f"IF({self._instant(text, text_with_offset, pattern)} IS NULL, NULL, {parsed})"
        epoch_seconds = (
            f"unix_seconds({self._instant(text, text_with_offset, pattern)})"
        )
        timestamp = f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + {epoch_seconds} * INTERVAL 1 SECOND)"
        source_zone = UTC if has_offset else self.zone
        if not (source_zone and target_zone):
            return timestamp
        return f"convert_timezone({literal(source_zone)}, {literal(target_zone)}, {timestamp})"

    def _instant(self, text: str, text_with_offset: str, pattern: str) -> str:
        regex = "".join(
            (
                f"(?:{FIELD_PATTERNS[token[0]]})"
                if token["field"]
                else re.escape(token["quoted"] or token["plain"])
            )
            for token in FORMAT_TOKEN.finditer(self.pattern)
        )
        is_match = f"{text} RLIKE " + literal(rf"\A{regex}\z")
        return f"IF({is_match}, try_to_timestamp({text_with_offset}, {literal(pattern)}), NULL)"

    @property
    def _letters(self) -> set[str]:
        return {
            token[0][0]
            for token in FORMAT_TOKEN.finditer(self.pattern)
            if token["field"]
        }


def parse_date(text: str, formats: Sequence[DateFormat]) -> str:
    """Return SQL for (format_name, standard_value) from the first matching format, or null. Zones are not converted."""
    return _parse_first_matching_format(text, formats, "string(date(_time))", None)


def parse_datetime(
    text: str, formats: Sequence[DateFormat], target_zone: str = UTC
) -> str:
    """Like :func:`parse_date`, with second precision. Only values with a known zone are converted to ``target_zone``."""
    return _parse_first_matching_format(
        text, formats, "replace(string(_time), ' ', 'T')", target_zone
    )


def _parse_first_matching_format(
    text: str, formats: Sequence[DateFormat], output_expr: str, target_zone: str | None
) -> str:
    """Try each format in order, at most once. A value outside years 1 to 9999 after zone conversion does not match."""

    def try_parse(date_format: DateFormat) -> str:
        valid_times = f"filter(array({date_format.local_time(text, target_zone)}), _time -> year(_time) BETWEEN 1 AND 9999)"
        result_struct = named_struct(
            format_name=literal(date_format.name), standard_value=output_expr
        )
        return f"get(transform({valid_times}, _time -> {result_struct}), 0)"

    return function_call("coalesce", map(try_parse, formats))
