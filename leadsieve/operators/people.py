"""Detect likely duplicate contacts, linked directly or transitively by shared email addresses or phone numbers."""

from pyspark.sql import DataFrame

from leadsieve.functions.expressions import with_columns, project, aggregate_by
from leadsieve.functions.text import email_key, phone_key
from leadsieve.operators.cleaning import deduplicate_by_id
from leadsieve.operators.components import connected_components
from leadsieve.operators.long_form import unpivot_strings
from leadsieve.operators.lookups import lookup_join, lookup_expressions
from leadsieve.runtime import checkpoint

CONTACT_KEY = ("contact_id",)


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Return each contact's duplicate group id (the smallest contact id) and the group's contact and account counts.

    Avoids a pairwise self-join: each match key is represented by its smallest contact id, and a contact with two
    keys adds an edge between their representatives. A widely shared key, such as a switchboard number, therefore
    adds at most one edge per contact.
    """
    match_keys = {"email": email_key("email"), "phone": phone_key("phone")}
    keyed_contacts = checkpoint(
        project(
            deduplicate_by_id(contacts), "account_id", contact_id="id", **match_keys
        )
    )
    key_values = unpivot_strings(keyed_contacts, list(match_keys), "contact_id").filter(
        "value IS NOT NULL"
    )
    shared_keys = aggregate_by(
        key_values, "slot", "value", result="min(contact_id)", holders="count(*)"
    ).filter("holders > 1")
    linked = lookup_expressions(
        keyed_contacts,
        shared_keys,
        {"by_email": "email", "by_phone": "phone"},
        CONTACT_KEY,
    )
    linked = checkpoint(
        with_columns(linked, node="coalesce(by_email, by_phone, contact_id)").drop(
            *match_keys, "by_email"
        )
    )
    with_roots = lookup_join(
        linked,
        connected_components(project(linked, "node", other="by_phone")),
        ["node"],
        CONTACT_KEY,
    )
    grouped = checkpoint(
        project(with_roots, "contact_id", "account_id", group_id="coalesce(root, node)")
    )
    group_sizes = aggregate_by(
        grouped,
        "group_id",
        group_size="count(*)",
        account_count="count(DISTINCT account_id)",
    )
    return project(
        lookup_join(
            grouped, group_sizes.filter("group_size > 1"), ["group_id"], CONTACT_KEY
        ),
        "contact_id",
        "group_id",
        group_size="coalesce(group_size, 1)",
        account_count="coalesce(account_count, int(account_id IS NOT NULL))",
    )
