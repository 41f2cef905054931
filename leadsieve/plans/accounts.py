"""Jobs that summarize accounts and enrich leads with the account matched by company name."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import LEAD_ID
from leadsieve.functions.expressions import project
from leadsieve.operators import accounts
from leadsieve.operators.master import model_ready
from leadsieve.plans.inputs import crm_master
from leadsieve.sources.crm import read_crm_tables
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.schemas import ACCOUNTS, CONTACTS, EVENTS, LEADS


def account_contact_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's contact count, contact diversity and most common contact source."""
    return accounts.build_account_contact_context(
        *read_crm_tables(spark, data_dir, ACCOUNTS, CONTACTS)
    )


def account_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's events by type, both its own and those of its contacts."""
    return accounts.build_account_event_features(
        *read_crm_tables(spark, data_dir, ACCOUNTS, CONTACTS, EVENTS)
    )


def match_leads_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lead to at most one account by company name."""
    leads, accounts_df = read_crm_tables(spark, data_dir, LEADS, ACCOUNTS)
    matched = accounts.with_matched_account(
        project(leads, "company", lead_id="id"), accounts_df
    )
    return matched.select(LEAD_ID, "company_norm", "account_id", "candidate_count")


def account_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many leads match an account by company name."""
    return accounts.compute_account_match_rate(
        *read_crm_tables(spark, data_dir, LEADS, ACCOUNTS)
    )


def account_history_at_lead_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's point-in-time account history, using only data known before the lead was created."""
    return accounts.build_account_history_at_creation(
        *read_crm_tables(spark, data_dir, LEADS, ACCOUNTS, CONTACTS, EVENTS)
    )


def build_enriched_lead_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lead master enriched with account, contact and event data, along with its model-ready version."""
    outputs = OutputWriter(spark, output_dir)
    enriched = accounts.enrich_master(
        crm_master(spark, data_dir, keep_personal=True),
        *read_crm_tables(spark, data_dir, ACCOUNTS, CONTACTS, EVENTS)
    )
    saved_master = outputs.table("enriched_lead_master", enriched)
    outputs.table(
        "enriched_model_ready", model_ready(saved_master, keep_owner_is_active=True)
    )
    return saved_master
