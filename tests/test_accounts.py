import pytest

from leadsieve.operators import accounts, quality
from leadsieve.plans.accounts import build_enriched_lead_master
from leadsieve.sources.schemas import (
    ACCOUNTS,
    CONTACTS,
    EVENTS,
    LEADS,
    ORDER_ITEMS,
    ORDERS,
)
from leadsieve.sources.tables import create_local_table
from tests.support import make_raw_table, collect_sorted_rows


@pytest.fixture(scope="module")
def known(spark):
    rows = [
        ("001b", "ACME, Inc"),
        ("001a", "Acme Inc."),
        ("001a", "Acme Inc."),
        ("001c", "見積"),
        ("001d", None),
    ]
    return make_raw_table(
        spark,
        ACCOUNTS,
        *({"id": account_id, "name": name} for account_id, name in rows)
    )


def test_name_match_picks_lowest_account_id_and_ignores_empty_join_keys(
    spark, either_size, known
):
    leads_df = create_local_table(
        spark,
        [("1", " acme  inc"), ("2", "見積"), ("3", None)],
        "lead_id string, company string",
    )
    matched_df = accounts.with_matched_account(leads_df, known)
    actual = collect_sorted_rows(matched_df, "lead_id", "account_id", "candidate_count")
    assert actual == [("1", "001a", 2), ("2", None, 0), ("3", None, 0)]


def test_match_rate_without_leads_is_null(spark, known):
    assert collect_sorted_rows(
        accounts.compute_account_match_rate(make_raw_table(spark, LEADS), known)
    ) == [(0, 5, 0, 0, None)]


def test_history_excludes_records_on_or_after_lead_creation_date(
    spark, either_size, known
):
    days = ["2024-01-01", "2024-01-01", "2024-01-05", "2024-01-09", "TBD"]
    history = [
        {"id": day, "account_id": "001a", "what_id": "001a", "created_date": day}
        for day in days
    ]
    leads_df = make_raw_table(
        spark,
        LEADS,
        *({"id": day, "company": "Acme Inc", "created_date": day} for day in set(days))
    )
    result_df = accounts.build_account_history_at_creation(
        leads_df,
        known,
        make_raw_table(spark, CONTACTS, *history),
        make_raw_table(spark, EVENTS, *history[:2]),
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (0, 0, None),
        (1, 1, 4),
        (2, 1, 8),
        (0, 0, None),
    ]


def test_enriched_model_ready_table_excludes_identifiers_and_dates(
    spark, small_dir, tmp_path
):
    enriched_df = build_enriched_lead_master(spark, small_dir, str(tmp_path))
    model_ready_df = spark.read.parquet(str(tmp_path / "enriched_model_ready"))
    assert model_ready_df.count() == 500
    assert set(enriched_df.columns) - set(model_ready_df.columns) == {
        "company",
        "company_norm",
        "account_id",
        "account_number",
        "account_created_date",
        "last_contact_event_date",
    }


def test_order_reconciliation_is_exact_when_multiplication_overflows(spark):
    huge = 2**62
    lines = {
        "rounded": (3, 33, 10, 90),
        "one off": (1, 100, None, 101),
        "huge": (huge, huge, 0, 5),
        "exact": (huge, 2, 50, huge),
    }
    items = [
        dict(
            zip(("quantity", "unit_price", "discount_pct", "line_total"), line),
            id=name,
            order_id=name,
        )
        for name, line in lines.items()
    ]
    orders = [{"id": name, "total_amount": line[-1]} for name, line in lines.items()]
    reconciled_df = quality.reconcile_orders(
        make_raw_table(spark, ORDERS, *orders),
        make_raw_table(spark, ORDER_ITEMS, *items, *items),
    )
    verdicts = dict(collect_sorted_rows(reconciled_df, "order_id", "verdict"))
    assert verdicts == {
        "rounded": "ok",
        "one off": "bad_lines",
        "huge": "bad_lines",
        "exact": "ok",
    }
