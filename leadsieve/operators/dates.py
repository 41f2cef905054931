"""Standardize the date and timestamp columns of raw tables and external lists to the format downstream jobs expect."""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import DateTimeException
from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import InputError
from leadsieve.functions.date_formats import (
    ISO_DATETIME,
    ISO_DATE,
    UTC,
    DateFormat,
    parse_datetime,
    parse_date,
)
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    case_when,
    literal,
    project,
    aggregate_by,
)
from leadsieve.functions.schema import existing_columns
from leadsieve.operators.cleaning import union_all
from leadsieve.operators.long_form import slot_to_name, unpivot_strings
from leadsieve.sources.schemas import Entity, ColumnKind
from leadsieve.sources.tables import create_local_table

DATE_FORMATS = (f"iso={ISO_DATE}", "us=MM/dd/yyyy")
TIMESTAMP_FORMATS = (
    f"iso={ISO_DATETIME}",
    f"zoned={ISO_DATETIME}XXX",
    "us=MM/dd/yyyy HH:mm:ss",
)

COLUMN_KEY = ("table_name", "column_name")

# Format name reported for values that match no format.
NO_FORMAT = "none"


@dataclass(frozen=True)
class DateStandard:
    """The formats to try, in order, on date and timestamp columns, and the target time zone."""

    formats: Mapping[ColumnKind, Sequence[DateFormat]]
    zone: str = UTC

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        dates: Sequence[str | DateFormat] = DATE_FORMATS,
        clocks: Sequence[str | DateFormat] = TIMESTAMP_FORMATS,
        zone: str = UTC,
    ) -> "DateStandard":
        """Create an instance, validating the formats and time zones before any table is read."""
        formats = {
            ColumnKind.DATE: list(map(DateFormat.of, dates)),
            ColumnKind.CLOCK: list(map(DateFormat.of, clocks)),
        }
        for kind, kind_formats in formats.items():
            if not kind_formats or len(
                {NO_FORMAT, *(fmt.name for fmt in kind_formats)}
            ) <= len(kind_formats):
                raise InputError(
                    f"Name at least one {kind} format, each differently and none {NO_FORMAT!r}"
                )
        for zone_id in {
            zone,
            *(fmt.zone for fmt in formats[ColumnKind.CLOCK] if fmt.zone),
        } - {UTC}:
            try:
                spark.sql(
                    f"SELECT convert_timezone({literal(zone_id)}, '{UTC}', localtimestamp())"
                ).collect()
            except DateTimeException as error:
                raise InputError(f"Unknown time zone: {zone_id}") from error
        return cls(formats, zone)

    def standardize(self, raw_df: DataFrame, entity: Entity) -> DataFrame:
        """Standardize each date and timestamp without a shuffle. Values that match no format become null."""
        columns = self.columns(entity)
        return with_columns(
            raw_df,
            **{
                name: f"{self._reading(name, kind)}.standard_value"
                for name, kind in columns.items()
            },
        )

    def readings(self, tables: Mapping[Entity, DataFrame]) -> DataFrame:
        """Return the format, standardized value and row count per column and distinct ``raw_value``.

        Rows are aggregated first, so each distinct value is parsed only once.
        """
        counts_df = self.value_counts(tables)
        parse_expr = case_when(
            (f"kind = '{kind}'", self._reading("raw_value", kind))
            for kind in self.formats
        )
        return with_columns(counts_df, reading=parse_expr).select(
            *COLUMN_KEY, "raw_value", "reading.*", "row_count"
        )

    def format_counts(
        self, parsed_df: DataFrame, entities: Sequence[Entity]
    ) -> DataFrame:
        """Count values per column and format, including unmatched values and formats with a count of zero."""
        zero_counts = [
            (entity.table, column, name, 0)
            for entity in entities
            for column, kind in self.columns(entity).items()
            for name in (*(fmt.name for fmt in self.formats[kind]), NO_FORMAT)
        ]
        observed_df = parsed_df.select(*COLUMN_KEY, "format_name", "row_count").fillna(
            NO_FORMAT, "format_name"
        )
        combined_df = observed_df.union(
            create_local_table(
                parsed_df.sparkSession, zero_counts, observed_df.schema.toDDL()
            )
        )
        return aggregate_by(
            combined_df, *COLUMN_KEY, "format_name", value_count="sum(row_count)"
        )

    def value_counts(self, tables: Mapping[Entity, DataFrame]) -> DataFrame:
        """Return the ``row_count`` of each distinct non-null ``raw_value`` per column, with the column's ``kind``."""
        long_df = union_all(
            self._cells(raw_df, entity) for entity, raw_df in tables.items()
        ).filter("raw_value IS NOT NULL")
        return aggregate_by(
            long_df, *COLUMN_KEY, "kind", "raw_value", row_count="count(*)"
        )

    def all_fits(
        self, value_expr: str, kind: ColumnKind, among: Container[str] | None = None
    ) -> str:
        """Build SQL for an array of (format_name, standard_value) per matching format, limited to ``among`` if given."""
        formats = (
            fmt for fmt in self.formats[kind] if among is None or fmt.name in among
        )
        return f"array_compact({function_call('array', (self._reading(value_expr, kind, [fmt]) for fmt in formats))})"

    def columns(self, entity: Entity) -> dict[str, ColumnKind]:
        """Return the date and timestamp columns of an entity."""
        return {
            name: kind for name, kind in entity.columns.items() if kind in self.formats
        }

    def _cells(self, raw_df: DataFrame, entity: Entity) -> DataFrame:
        names, kinds = zip(*self.columns(entity).items())
        metadata = {
            "table_name": literal(entity.table),
            "column_name": slot_to_name(names),
            "kind": slot_to_name(kinds),
        }
        return project(unpivot_strings(raw_df, names), **metadata, raw_value="value")

    def _reading(
        self, value_expr: str, kind: ColumnKind, formats: Sequence[DateFormat] = ()
    ) -> str:
        formats = formats or self.formats[kind]
        return (
            parse_datetime(value_expr, formats, self.zone)
            if kind is ColumnKind.CLOCK
            else parse_date(value_expr, formats)
        )


def standardize_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str | DateFormat]
) -> DataFrame:
    """Standardize the date ``columns`` present in ``df``. Values that match no format are left unchanged."""
    date_formats = list(map(DateFormat.of, formats))
    date_cols = existing_columns(df, columns if date_formats else ())
    return with_columns(
        df,
        **{
            name: f"coalesce({parse_date(name, date_formats)}.standard_value, {name})"
            for name in date_cols
        },
    )
