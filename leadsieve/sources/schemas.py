"""Schemas of the nine CRM exports: columns, parsers and processed-layer column names."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from leadsieve.functions.parsing import to_clock, to_date, to_flag


class ColumnKind(StrEnum):
    """Logical column type. DATE, CLOCK and FLAG columns stay strings in raw tables because they may be invalid."""

    TEXT = "text"
    INTEGER = "integer"
    TIMESTAMP = "timestamp"
    DATE = "date"
    CLOCK = "clock"
    FLAG = "flag"


PARSERS = {
    ColumnKind.DATE: to_date,
    ColumnKind.CLOCK: to_clock,
    ColumnKind.FLAG: to_flag,
}


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema of one CRM export.

    In the processed layer, ``prefix`` is applied to every column, or only to those in ``prefixed`` if it is set.
    """

    table: str
    export_file: str
    prefix: str
    columns: Mapping[str, ColumnKind]
    prefixed: tuple[str, ...] | None = None

    def processed_name(self, column: str) -> str:
        skip_prefix = self.prefixed is not None and column not in self.prefixed
        return (
            column
            if skip_prefix or column.startswith(self.prefix)
            else self.prefix + column
        )

    def parsed(self, column: str) -> str:
        """Return a SQL expression for the typed value of a raw column."""
        parser = PARSERS.get(self.columns[column])
        return parser(column) if parser else column


def _columns(spec: str) -> dict[str, ColumnKind]:
    """Parse whitespace-separated ``name:kind`` tokens into a column mapping. The kind defaults to text."""
    tokens = (token.partition(":") for token in spec.split())
    return {name: ColumnKind(kind or ColumnKind.TEXT) for name, _, kind in tokens}


LEADS = Entity(
    "crm_leads",
    "lead.csv",
    "lead_",
    _columns(
        """id first_name last_name company email phone status lead_source owner_id created_date:date
        is_converted:flag converted_account_id converted_contact_id converted_opportunity_id"""
    ),
    prefixed=("id", "owner_id", "created_date", "is_converted"),
)
TASKS = Entity(
    "crm_tasks",
    "tasks.csv",
    "task_",
    _columns(
        """id subject type status priority owner_id who_id what_id activity_date:date is_closed:flag
        created_date:date exported_at:timestamp"""
    ),
)
USERS = Entity(
    "crm_users",
    "user.csv",
    "user_",
    _columns(
        "id first_name last_name name title role manager_id department email is_active:flag hire_date:date"
    ),
)
ACCOUNTS = Entity(
    "crm_accounts",
    "accounts.csv",
    "account_",
    _columns(
        """id name account_number owner_id type industry annual_revenue:integer employee_count:integer
        billing_city billing_state billing_country created_date:date is_active:flag"""
    ),
)
CONTACTS = Entity(
    "crm_contacts",
    "contact.csv",
    "contact_",
    _columns(
        """id account_id owner_id first_name last_name email phone title department lead_source
        created_date:date is_primary:flag"""
    ),
)
EVENTS = Entity(
    "crm_events",
    "event.csv",
    "event_",
    _columns(
        """id subject type owner_id who_id what_id location start_datetime:clock end_datetime:clock
        is_all_day_event:flag created_date:date"""
    ),
)
OPPORTUNITIES = Entity(
    "crm_opportunities",
    "opportunity.csv",
    "opportunity_",
    _columns(
        """id name account_id owner_id stage_name amount:integer probability:integer close_date:date
        lead_source lead_source_id created_date:date"""
    ),
)
ORDERS = Entity(
    "crm_orders",
    "order.csv",
    "order_",
    _columns(
        """id order_number account_id opportunity_id owner_id status effective_date:date total_amount:integer
        contract_term_months:integer created_date:date"""
    ),
)
ORDER_ITEMS = Entity(
    "crm_order_items",
    "order_items.csv",
    "order_item_",
    _columns(
        """id order_id product_code product_name quantity:integer unit_price:integer discount_pct:integer
        line_total:integer service_start_date:date"""
    ),
)

ENTITIES = (
    LEADS,
    TASKS,
    USERS,
    ACCOUNTS,
    CONTACTS,
    EVENTS,
    OPPORTUNITIES,
    ORDERS,
    ORDER_ITEMS,
)

# Timestamp of the nightly export that delivered the row. This is metadata, and ad hoc exports may omit it.
EXPORTED_AT = "exported_at"

# The entities that each foreign key column may reference, regardless of which table it appears in.
FOREIGN_KEYS = {
    "owner_id": (USERS,),
    "manager_id": (USERS,),
    "account_id": (ACCOUNTS,),
    "converted_account_id": (ACCOUNTS,),
    "converted_contact_id": (CONTACTS,),
    "opportunity_id": (OPPORTUNITIES,),
    "converted_opportunity_id": (OPPORTUNITIES,),
    "lead_source_id": (LEADS,),
    "order_id": (ORDERS,),
    "who_id": (LEADS, CONTACTS),
    "what_id": (ACCOUNTS, OPPORTUNITIES),
}
