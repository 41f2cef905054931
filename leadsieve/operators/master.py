"""Build the lead master (one row per lead) and the model-ready tables derived from it."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from leadsieve.columns import CONVERTED, DAY_COUNTS, LEAD_ID, TASK_COUNTS, TASK_DATES
from leadsieve.functions.expressions import with_columns, project
from leadsieve.functions.numeric import days_between
from leadsieve.functions.schema import move_column_to_end, require_columns
from leadsieve.operators.cleaning import clean_leads, build_owner_context
from leadsieve.operators.lookups import lookup_join

PII_COLUMNS = (
    "first_name",
    "last_name",
    "company",
    "email",
    "phone",
    "owner_first_name",
    "owner_last_name",
    "owner_name",
    "owner_title",
)

# Populated when a lead converts, so they would leak the label.
CONVERSION_ID_COLUMNS = (
    "converted_account_id",
    "converted_contact_id",
    "converted_opportunity_id",
)

ACCOUNT_IDENTIFIER_COLUMNS = (
    "company_norm",
    "account_id",
    "account_name",
    "account_number",
)
RAW_DATE_COLUMNS = (
    "lead_created_date",
    "owner_hire_date",
    *TASK_DATES,
    "account_created_date",
    "last_contact_created_date",
    "last_account_event_date",
    "last_contact_event_date",
)

LEAD_COLUMNS = (
    "status",
    "lead_source",
    "lead_owner_id",
    "lead_created_date",
    *CONVERSION_ID_COLUMNS,
)
OWNER_COLUMNS = ("owner_role", "owner_department", "owner_is_active", "owner_hire_date")


def with_owner(leads_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Left-join owner attributes to cleaned leads. They are null where the owner is unknown."""
    return lookup_join(
        leads_df, build_owner_context(users_df), ["lead_owner_id"], [LEAD_ID]
    )


def lead_master(
    leads_df: DataFrame,
    task_activity_df: DataFrame,
    users_df: DataFrame,
    *,
    as_of: datetime.date | None = None,
    keep_personal: bool = False,
) -> DataFrame:
    """Clean raw leads and add owner attributes, task aggregates and day counts, with the label as the last column.

    Lead age is measured as of ``as_of``, which defaults to the latest lead creation date.
    """
    cleaned_df = clean_leads(leads_df)
    joined_df = with_owner(cleaned_df, users_df).join(task_activity_df, LEAD_ID, "left")
    return finalize_master(joined_df, as_of or cleaned_df, keep_personal)


def finalize_master(
    joined_df: DataFrame, as_of: datetime.date | DataFrame, keep_personal: bool = False
) -> DataFrame:
    """Derive and select the master columns from leads already joined with owner and task activity.

    ``as_of`` is either a date or a DataFrame of leads whose latest creation date is used.
    """
    as_of_col = (
        as_of.agg(F.max("lead_created_date")).scalar()
        if isinstance(as_of, DataFrame)
        else lit(as_of)
    )
    master = with_columns(
        joined_df.withColumn("_as_of", as_of_col),
        **{column: f"coalesce({column}, 0)" for column in TASK_COUNTS},
        **{flag: f"int({flag})" for flag in ("owner_is_active", CONVERTED)},
        lead_age_days=days_between("lead_created_date", "_as_of"),
        owner_tenure_days=days_between("owner_hire_date", "lead_created_date"),
        days_since_last_task_created=days_between(
            "last_task_created_date", "lead_created_date"
        ),
        days_since_last_task_activity=days_between(
            "last_task_activity_date", "lead_created_date"
        ),
    )
    pii_columns = PII_COLUMNS if keep_personal else ()
    return project(
        master,
        LEAD_ID,
        *pii_columns,
        *LEAD_COLUMNS,
        *OWNER_COLUMNS,
        *TASK_COUNTS,
        *TASK_DATES,
        *DAY_COUNTS,
        CONVERTED,
    )


def model_ready(
    master: DataFrame, *, keep_owner_id: bool = True, keep_owner_is_active: bool = False
) -> DataFrame:
    """Drop PII, raw dates, account identifiers and conversion ids from any master table, and move the label last.

    ``lead_id`` is retained as the row identifier; it is never used as a feature.
    """
    require_columns(master, [CONVERTED], "The lead master")
    keep_flags = {
        "lead_owner_id": keep_owner_id,
        "owner_is_active": keep_owner_is_active,
    }
    excluded_columns = [column for column, keep in keep_flags.items() if not keep]
    return move_column_to_end(
        master.drop(
            *PII_COLUMNS,
            *CONVERSION_ID_COLUMNS,
            *ACCOUNT_IDENTIFIER_COLUMNS,
            *RAW_DATE_COLUMNS,
            *excluded_columns,
        ),
        CONVERTED,
    )
