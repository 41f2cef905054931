"""Infer unspecified date and timestamp formats from the other values in the same column.

``03/04/2024`` could be in March or April, but ``03/14/2024`` matches only one format. Rows with such values count as
evidence for that format in their column. When formats disagree on a value, one is chosen only if its evidence clearly
outweighs that of every conflicting format. Otherwise the value is left unparsed, since a wrong date is worse than a null.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.date_formats import ISO_DATETIME, ISO_DATE
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    case_when,
    literal,
    aggregate_by,
)
from leadsieve.operators.dates import COLUMN_KEY, DateStandard
from leadsieve.runtime import checkpoint
from leadsieve.sources.schemas import Entity, ColumnKind

# Date and timestamp formats commonly exported by CRM systems and spreadsheets.
COMMON_DATE_FORMATS = (
    f"iso={ISO_DATE}",
    "month_first=M/d/yyyy",
    "day_first=d/M/yyyy",
    "dotted=d.M.yyyy",
    "year_first=yyyy/M/d",
    "month_worded=MMM d, yyyy",
    "day_worded=d MMM yyyy",
)
COMMON_TIMESTAMP_FORMATS = (
    f"iso={ISO_DATETIME}",
    f"zoned={ISO_DATETIME}XXX",
    "spaced=yyyy-MM-dd HH:mm:ss",
    "month_first=M/d/yyyy H:mm:ss",
    "day_first=d/M/yyyy H:mm:ss",
    "dotted=d.M.yyyy H:mm:ss",
    "month_first_minutes=M/d/yyyy H:mm",
    "day_first_minutes=d/M/yyyy H:mm",
    "dotted_minutes=d.M.yyyy H:mm",
)

# Minimum ratio of a format's evidence to that of each conflicting format.
MIN_ODDS = 20.0


class InferredDateFormats:
    """Per-column date formats, inferred from all rows of the raw tables and chosen from ``candidates``.

    ``evidence`` has one row per column and format matching any of its values: ``fitting_count`` rows match the format,
    and ``evidence_count`` of those match no other. Values are aggregated first, so each is parsed only once per format.
    """

    def __init__(
        self,
        tables: Mapping[Entity, DataFrame],
        candidates: DateStandard,
        odds: float = MIN_ODDS,
    ):
        if not odds > 1:
            raise InputError(
                f"The odds that settle a date must be above 1, unlike {odds}"
            )
        self._candidates, self._odds = candidates, odds
        matches_expr = case_when(
            (f"kind = '{kind}'", candidates.all_fits("raw_value", kind))
            for kind in candidates.formats
        )
        self._values = checkpoint(
            with_columns(candidates.value_counts(tables), fits=matches_expr)
        )
        matches_df = self._values.selectExpr(
            *COLUMN_KEY, "row_count", "size(fits) AS formats", "inline(fits)"
        )
        count_exprs = {
            "fitting_count": "sum(row_count)",
            "evidence_count": "sum(IF(formats = 1, row_count, 0))",
        }
        self.evidence = checkpoint(
            aggregate_by(matches_df, *COLUMN_KEY, "format_name", **count_exprs)
        )
        self._weights: dict[tuple[str, str], dict[str, int]] = defaultdict(dict)
        for row in self.evidence.collect():
            self._weights[row.table_name, row.column_name][
                row.format_name
            ] = row.evidence_count

    def readings(self) -> DataFrame:
        """Return the format, standardized value, verdict and row count per column and distinct ``raw_value``.

        The verdict is ``certain`` if all matching formats agree, ``inferred`` if the column's evidence resolves the
        conflict, ``ambiguous`` if it does not, and ``unreadable`` if no format matches. The last two have a null
        format and standardized value.
        """
        weight_cases = [
            (
                f"table_name = {literal(table)} AND column_name = {literal(column)}",
                _to_map_literal(weights),
            )
            for (table, column), weights in self._weights.items()
        ]
        weighted_df = with_columns(
            self._values,
            weights=case_when([*weight_cases, ("true", _to_map_literal({}))]),
        )
        verdict_cases = {
            "size(fits) = 0": "'unreadable'",
            "reading IS NULL": "'ambiguous'",
            "size(array_distinct(fits.standard_value)) > 1": "'inferred'",
        }
        parsed_df = with_columns(weighted_df, reading=self._winner("fits", "weights"))
        classified_df = with_columns(
            parsed_df, verdict=case_when(verdict_cases.items(), "'certain'")
        )
        return classified_df.select(
            *COLUMN_KEY, "raw_value", "reading.*", "verdict", "row_count"
        )

    def standardize(self, raw_df: DataFrame, entity: Entity) -> DataFrame:
        """Replace an input table's dates and timestamps with the values from :meth:`readings`, without a shuffle."""
        columns = self._candidates.columns(entity)
        return with_columns(
            raw_df,
            **{
                name: self._standard_value(entity.table, name, kind)
                for name, kind in columns.items()
            },
        )

    def _standard_value(self, table: str, column: str, kind: ColumnKind) -> str:
        """Build SQL for a column's standardized value, trying only the formats observed in that column."""
        if not (weights := self._weights.get((table, column))):
            return "string(NULL)"
        matches_expr = self._candidates.all_fits(column, kind, among=weights)
        return f"transform(array({matches_expr}), _fits -> {self._winner('_fits', _to_map_literal(weights))})[0].standard_value"

    def _winner(self, matches_expr: str, weights_expr: str) -> str:
        """Build SQL selecting the best match. Among formats that agree, prefer the most evidence, then the first listed."""
        weight, other_weight = (
            f"{weights_expr}[{alias}.format_name]" for alias in ("_own", "_other")
        )
        meets_min_odds = (
            f"{weight} > 0 AND {weight} >= {literal(self._odds)} * {other_weight}"
        )
        is_preferred = f"IF(_own.standard_value = _other.standard_value, {weight} >= {other_weight}, {meets_min_odds})"
        return f"get(filter({matches_expr}, _own -> forall({matches_expr}, _other -> {is_preferred})), 0)"


def _to_map_literal(weights: Mapping[str, int]) -> str:
    map_expr = function_call(
        "map", (f"{literal(name)}, {count}L" for name, count in weights.items())
    )
    return f"CAST({map_expr} AS map<string, bigint>)"
