"""Data quality checks for raw CRM tables. Run them before cleaning, which would mask the issues.

Multi-table checks take a mapping from entity to raw DataFrame and report only on the tables provided.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    literal_list,
    explode_structs,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.parsing import to_clock, to_date, to_flag
from leadsieve.functions.text import normalize_label, spelling_key, trimmed
from leadsieve.operators.cleaning import union_all, deduplicate_by_id
from leadsieve.operators.distributions import Distribution
from leadsieve.runtime import checkpoint
from leadsieve.sources.schemas import (
    ACCOUNTS,
    EVENTS,
    EXPORTED_AT,
    FOREIGN_KEYS,
    LEADS,
    OPPORTUNITIES,
    ORDER_ITEMS,
    ORDERS,
    PARSERS,
    TASKS,
    USERS,
    Entity,
)

RawTables = Mapping[Entity, DataFrame]

# A value is an outlier if it lies more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5

NUMERIC_COLUMNS = {
    ACCOUNTS: ("annual_revenue", "employee_count"),
    OPPORTUNITIES: ("amount",),
    ORDERS: ("total_amount",),
    ORDER_ITEMS: ("quantity", "unit_price", "line_total"),
}

LABEL_COLUMNS = {
    LEADS: ("status", "lead_source"),
    TASKS: ("status", "priority"),
    USERS: ("role",),
    ACCOUNTS: ("industry", "billing_city", "billing_state", "billing_country"),
}

# Maps each entity to (rule name, violation condition). A null or invalid field makes the condition null.
CONSISTENCY_RULES = {
    LEADS: (
        "conversion_link",
        f"{to_flag('is_converted')} != (converted_account_id IS NOT NULL)",
    ),
    TASKS: (
        "closed_status",
        f"{to_flag('is_closed')} != ({normalize_label('status')} = 'completed')",
    ),
    EVENTS: (
        "ends_before_start",
        f"{to_clock('end_datetime')} < {to_clock('start_datetime')}",
    ),
    OPPORTUNITIES: (
        "stage_probability",
        f"""stage_name IS NOT NULL AND CASE {normalize_label("stage_name")} WHEN 'closed won' THEN probability != 100
                                                                   WHEN 'closed lost' THEN probability != 0
                                                                   ELSE probability NOT BETWEEN 1 AND 99 END""",
    ),
    ORDERS: (
        "effective_before_created",
        f"{to_date('effective_date')} < {to_date('created_date')}",
    ),
}


class _ColumnIndex:
    """Assigns a ``slot`` index to columns across tables so that a single aggregation can check them all."""

    def __init__(
        self, tables: RawTables, columns_by_entity: Mapping[Entity, tuple[str, ...]]
    ):
        self._tables = {
            entity: df for entity, df in tables.items() if columns_by_entity.get(entity)
        }
        self.slots = [
            (entity, column)
            for entity in self._tables
            for column in columns_by_entity[entity]
        ]

    def stack(
        self,
        value_expr: Callable[[Entity, str], str] = lambda _, column: column,
        *extra_columns: str,
    ) -> DataFrame:
        """Unpivot the indexed columns into one (slot, value) row per non-null source value."""
        unpivoted_dfs = []
        for entity, df in self._tables.items():
            structs = (
                named_struct(
                    slot=str(slot),
                    filled=f"{column} IS NOT NULL",
                    value=value_expr(entity, column),
                )
                for slot, (slot_entity, column) in enumerate(self.slots)
                if slot_entity is entity
            )
            unpivoted_dfs.append(
                df.selectExpr(explode_structs(structs), *extra_columns)
            )
        return union_all(unpivoted_dfs).filter("filled").drop("filled")

    def per_slot(self, value_expr: Callable[[Entity, str], str]) -> str:
        """Build a SQL expression that selects the ``value_expr`` result for each row's ``slot``."""
        return f"{function_call('array', (value_expr(entity, column) for entity, column in self.slots))}[slot]"

    def names(self) -> dict[str, str]:
        return {
            "table_name": self.per_slot(lambda entity, _: literal(entity.table)),
            "column_name": self.per_slot(lambda _, column: literal(column)),
        }


def find_duplicate_ids(tables: RawTables) -> DataFrame:
    """Return ids that occur more than once, with their row count and number of distinct versions."""

    def find_table_duplicates(entity: Entity, df: DataFrame) -> DataFrame:
        versions = aggregate_by(
            df,
            *(name for name in df.columns if name != EXPORTED_AT),
            _copies="count(*)",
        )
        id_counts = aggregate_by(
            versions, "id", row_count="sum(_copies)", version_count="count(*)"
        )
        return id_counts.filter("row_count > 1").selectExpr(
            f"{literal(entity.table)} AS table_name", "*"
        )

    return union_all(find_table_duplicates(entity, df) for entity, df in tables.items())


def count_invalid_values(tables: RawTables) -> DataFrame:
    """Return the non-null count, invalid count and most common invalid value per date, timestamp and boolean column."""
    typed_columns = {
        entity: tuple(name for name, kind in entity.columns.items() if kind in PARSERS)
        for entity in tables
    }
    column_index = _ColumnIndex(tables, typed_columns)
    invalid_values = column_index.stack(
        lambda entity, column: f"IF({entity.parsed(column)} IS NULL, {column}, NULL)"
    )
    column_stats = aggregate_by(
        aggregate_by(invalid_values, "slot", "value", n="count(*)"),
        "slot",
        filled="sum(n)",
        invalid="sum(n) FILTER (WHERE value IS NOT NULL)",
        commonest="min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL)",
    )
    all_slots = project(
        column_stats.sparkSession.range(len(column_index.slots), numPartitions=1),
        slot="int(id)",
    )
    return project(
        all_slots.join(column_stats, "slot", "left"),
        **column_index.names(),
        kind=column_index.per_slot(
            lambda entity, column: literal(entity.columns[column].value)
        ),
        filled_count="coalesce(filled, 0)",
        invalid_count="coalesce(invalid, 0)",
        commonest_invalid="commonest",
    )


def find_orphan_keys(tables: RawTables) -> DataFrame:
    """Return foreign key values with no parent record, and their row counts. Keys are aggregated before the join."""
    checkable_keys = {
        key
        for key, parents in FOREIGN_KEYS.items()
        if all(parent in tables for parent in parents)
    }
    column_index = _ColumnIndex(
        tables,
        {
            entity: tuple(name for name in entity.columns if name in checkable_keys)
            for entity in tables
        },
    )
    parent_tables_expr = column_index.per_slot(
        lambda _, column: f"array({literal_list(parent.table for parent in FOREIGN_KEYS[column])})"
    )
    parent_entities = dict.fromkeys(
        parent for _, column in column_index.slots for parent in FOREIGN_KEYS[column]
    )
    parent_ids = union_all(
        project(tables[parent], "id", parent=literal(parent.table))
        for parent in parent_entities
    ).distinct()
    key_counts = aggregate_by(
        column_index.stack(), "slot", "value", row_count="count(*)"
    )
    orphans = key_counts.join(
        parent_ids,
        expr(f"value = id AND array_contains({parent_tables_expr}, parent)"),
        "left_anti",
    )
    return project(
        orphans, **column_index.names(), key_value="value", row_count="row_count"
    )


def find_numeric_outliers(tables: RawTables) -> DataFrame:
    """Return numeric values outside their column's IQR fences, computed from exact quartiles."""
    column_index = _ColumnIndex(
        {entity: deduplicate_by_id(df) for entity, df in tables.items()},
        NUMERIC_COLUMNS,
    )
    numeric_values = checkpoint(column_index.stack(lambda _, column: column, "id"))
    counts = aggregate_by(
        with_columns(numeric_values, value="double(value)"),
        "slot",
        "value",
        ties="count(*)",
    )
    fences = project(
        Distribution.from_counts(
            counts, [column for _, column in column_index.slots]
        ).quartiles(),
        "slot",
        lower_fence=f"q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1)",
        upper_fence=f"q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1)",
    )
    # Safe to broadcast: the fences table has only one row per column.
    outliers = numeric_values.join(broadcast(fences), "slot").filter(
        "value NOT BETWEEN lower_fence AND upper_fence"
    )
    return project(
        outliers,
        **column_index.names(),
        **{name: name for name in ("id", "value", "lower_fence", "upper_fence")},
    )


def find_inconsistent_records(tables: RawTables) -> DataFrame:
    """Return records that violate a cross-field consistency rule, with the name of the rule."""
    return union_all(
        project(
            tables[entity].filter(violation_condition),
            table_name=literal(entity.table),
            id="id",
            rule=literal(rule),
        )
        for entity, (rule, violation_condition) in CONSISTENCY_RULES.items()
        if entity in tables
    ).distinct()


def build_label_mapping(tables: RawTables) -> DataFrame:
    """Map each raw label to its canonical form: the most frequent spelling with the same letters and digits, trimmed."""
    column_index = _ColumnIndex(tables, LABEL_COLUMNS)
    spellings = with_columns(
        aggregate_by(column_index.stack(), "slot", "value", row_count="count(*)"),
        letters=spelling_key("value"),
    )
    most_frequent_expr = (
        "first(value) OVER (PARTITION BY slot, letters ORDER BY row_count DESC, value)"
    )
    return project(
        spellings,
        **column_index.names(),
        raw_value="value",
        standard_value=f"IF(letters = '', NULL, {trimmed(most_frequent_expr)})",
        row_count="row_count",
    )


def reconcile_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Reconcile each order total with its line items, and each line total with its quantity, price and discount."""
    # Compare as decimals scaled by 100 to keep the arithmetic exact. A product that overflows is invalid anyway.
    expected_cents = "try_multiply(CAST(quantity AS DECIMAL(19)) * unit_price, 100BD - coalesce(discount_pct, 0))"
    line_totals = aggregate_by(
        deduplicate_by_id(order_items),
        "order_id",
        lines="count(*)",
        total="sum(line_total)",
        good=f"count_if(abs(try_subtract({expected_cents}, 100BD * line_total)) < 100)",
    )
    return project(
        project(orders, "total_amount", order_id="id").join(
            line_totals, "order_id", "left"
        ),
        "order_id",
        "total_amount",
        line_count="coalesce(lines, 0)",
        lines_total="coalesce(total, 0)",
        bad_line_count="coalesce(lines - good, 0)",
        difference="total_amount - lines_total",
        verdict="""CASE WHEN line_count = 0 THEN 'no_lines' WHEN total_amount IS NULL THEN 'no_total'
                        WHEN difference != 0 THEN 'mismatch' WHEN bad_line_count > 0 THEN 'bad_lines' ELSE 'ok' END""",
    )
