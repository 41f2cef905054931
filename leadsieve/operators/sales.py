"""Attribute opportunities and orders to their source leads."""

from pyspark.sql import DataFrame

from leadsieve.columns import LEAD_ID
from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.functions.numeric import total
from leadsieve.functions.text import normalize_label
from leadsieve.operators.cleaning import build_owner_context, deduplicate_by_id
from leadsieve.operators.lookups import lookup_join


def opportunity_summary(opportunities: DataFrame, orders: DataFrame) -> DataFrame:
    """Return counts and amounts of opportunities, won opportunities and non-cancelled orders per source lead."""
    non_cancelled_orders = orders.filter(
        f"NOT {normalize_label('status')} <=> 'cancelled'"
    )
    order_totals = aggregate_by(
        non_cancelled_orders,
        "opportunity_id",
        orders="count(*)",
        ordered="sum(total_amount)",
    )
    deals = project(
        opportunities.filter("lead_source_id IS NOT NULL"),
        "amount",
        opportunity_id="id",
        lead_id="lead_source_id",
        won=f"{normalize_label('stage_name')} = 'closed won'",
    )
    return aggregate_by(
        deals.join(order_totals, "opportunity_id", "left"),
        LEAD_ID,
        opportunity_count="count(*)",
        opportunity_amount=total("amount"),
        won_count="count_if(won)",
        won_amount=total("IF(won, amount, 0)"),
        order_count=total("orders"),
        order_amount=total("ordered"),
    )


def revenue_by_bucket(scored: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate the per-lead totals from :func:`opportunity_summary` by priority bucket."""
    return aggregate_by(
        scored.join(sales, LEAD_ID, "left"),
        "priority_bucket",
        lead_count="count(*)",
        leads_with_opportunity="count(opportunity_count)",
        **{
            name: total(name)
            for name in (
                "opportunity_count",
                "won_amount",
                "order_count",
                "order_amount",
            )
        },
        order_amount_per_lead=f"{total('order_amount')} / count(*)",
    )


def deals_with_context(
    opportunities: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per opportunity with its lead source, owner role and account name."""
    row_key = ["opportunity_id"]
    deals = project(
        opportunities,
        "lead_source",
        "account_id",
        opportunity_id="id",
        lead_owner_id="owner_id",
    )
    with_owner_role = lookup_join(
        deals,
        build_owner_context(users).select("lead_owner_id", "owner_role"),
        ["lead_owner_id"],
        row_key,
    )
    account_names = project(
        deduplicate_by_id(accounts), account_id="id", account_name="name"
    )
    return lookup_join(
        with_owner_role, account_names, ["account_id"], row_key, keys_from=deals
    ).drop("account_id", "lead_owner_id")
