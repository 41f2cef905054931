"""Data quality reports for the raw CRM tables."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import people, quality
from leadsieve.sources.crm import read_by_entity, read_crm_tables, read_raw
from leadsieve.sources.schemas import CONTACTS, ENTITIES, ORDER_ITEMS, ORDERS


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing exact duplicates from conflicting versions of a record."""
    return quality.find_duplicate_ids(read_by_entity(spark, data_dir, *ENTITIES))


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid dates, timestamps and flags that cleaning would convert to null."""
    return quality.count_invalid_values(read_by_entity(spark, data_dir, *ENTITIES))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching record in the referenced table."""
    return quality.find_orphan_keys(read_by_entity(spark, data_dir, *ENTITIES))


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in revenues, employee counts, amounts, quantities and prices."""
    return quality.find_numeric_outliers(
        read_by_entity(spark, data_dir, *quality.NUMERIC_COLUMNS)
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its line items, and each line item with its quantity, price and discount."""
    return quality.reconcile_orders(
        *read_crm_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def inconsistent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that violate cross-field consistency rules."""
    return quality.find_inconsistent_records(
        read_by_entity(spark, data_dir, *quality.CONSISTENCY_RULES)
    )


def normalize_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a category label to its canonical form."""
    return quality.build_label_mapping(
        read_by_entity(spark, data_dir, *quality.LABEL_COLUMNS)
    )


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that are transitively linked by a shared email address or phone number, even across accounts."""
    return people.find_duplicate_contacts(read_raw(spark, data_dir, CONTACTS))
