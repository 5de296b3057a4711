"""Data quality checks for unique, foreign key, not-null and length constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradehall.accounts.rules import ACCOUNT_FORM_RULES, CONSTRAINTS
from tradehall.catalog.submissions import OFFER_COLUMNS
from tradehall.operators.constraints import (
    TableConstraints,
    find_field_violations,
    find_duplicate_values,
)
from tradehall.schemas import (
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    REGISTRATIONS,
    SESSIONS,
    USERS,
    VISITS,
)


def check_unique_keys(
    users: DataFrame, sessions: DataFrame, visits: DataFrame, products: DataFrame
) -> DataFrame:
    """Find duplicate values in the declared unique keys and in ``product_id``, which lookups treat as a key."""
    tables = {USERS: users, SESSIONS: sessions, VISITS: visits, PRODUCTS: products}
    constraints = {**CONSTRAINTS, PRODUCTS: TableConstraints(unique=["product_id"])}
    duplicates = [
        find_duplicate_values(df, col_name).select(
            lit(table.name).alias("table_name"),
            lit(col_name).alias("column_name"),
            col(col_name).cast("string").alias("key_value"),
            "copies",
            "variants",
        )
        for table, df in tables.items()
        for col_name in constraints[table].unique
    ]
    return reduce(DataFrame.unionByName, duplicates)


def check_foreign_keys(
    users: DataFrame, sessions: DataFrame, visits: DataFrame
) -> DataFrame:
    """Find user ids that are referenced by sessions or visits but missing from ``users``."""

    def find_orphans(table_name: str, df: DataFrame, time_col: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy("user_id")
            .agg(
                count("*").alias("orphan_rows"),
                F.min(time_col).alias("first_seen"),
                F.max(time_col).alias("last_seen"),
            )
            .join(users.select("user_id"), "user_id", "left_anti")
            .select(lit(table_name).alias("table_name"), "*")
        )

    return find_orphans(SESSIONS.name, sessions, "session_start").union(
        find_orphans(VISITS.name, visits, "visit_time")
    )


def check_required_fields(
    users: DataFrame, registrations: DataFrame, product_submissions: DataFrame
) -> DataFrame:
    """Find not-null and length violations in accounts and in pending registrations and submissions."""
    checks = [
        (USERS, users, ACCOUNT_FORM_RULES),
        (REGISTRATIONS, registrations, ACCOUNT_FORM_RULES),
        (
            PRODUCT_SUBMISSIONS,
            product_submissions,
            TableConstraints(not_null=OFFER_COLUMNS),
        ),
    ]
    violations = [
        find_field_violations(df, constraints).select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).alias("row_id"),
            "column_name",
            "violation",
            "value_length",
        )
        for table, df, constraints in checks
    ]
    return reduce(DataFrame.unionByName, violations).distinct()
