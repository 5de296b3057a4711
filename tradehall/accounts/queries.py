"""Run the account jobs and data quality checks against an extract."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradehall.accounts import (
    authorization,
    integrity,
    migration,
    registration,
    retention,
    sessions,
)
from tradehall.plans.boot import boot
from tradehall.plans.trial import TOKEN_SECRET, create_warehouse, read
from tradehall.schemas import (
    INITIAL_PRODUCTS,
    LOGIN_ATTEMPTS,
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    PURCHASE_REQUESTS,
    REGISTRATIONS,
    SESSION_REQUESTS,
    SESSIONS,
    USERS,
    VISITS,
)
from tradehall.session import run_concurrently
from tradehall.sources.extract import Extract
from tradehall.table import Table

# Trial runs default to a fixed as-of time so that their results are comparable.
AS_OF_TIME = datetime(2025, 7, 1)
ARCHIVE_CUTOFF = datetime(2025, 4, 1)


def boot_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boot an existing installation twice and return the row counts before, between and after the runs."""
    tables = (USERS, SESSIONS, VISITS, PRODUCTS)
    warehouse = create_warehouse(spark, data_dir, *tables)

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, lambda table: warehouse.read(table).count(), tables
        )

    counts = [count_rows()]
    for _ in range(2):
        boot(warehouse, *read(spark, data_dir, INITIAL_PRODUCTS))
        counts.append(count_rows())
    schema = "table_name string, rows_before long, rows_after_first long, rows_after_second long"
    return spark.createDataFrame(
        list(zip((table.name for table in tables), *counts)), schema
    )


def migrate_account_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, drop, recreate and load the account tables, then return the row count reconciliation report."""
    warehouse = create_warehouse(spark, data_dir)
    migration.upgrade(warehouse)
    migration.downgrade(warehouse)
    migration.upgrade(warehouse)
    return migration.load_accounts(warehouse, Extract(spark, data_dir))


def seed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the default accounts twice and return all accounts, with new ones flagged as ``added``."""
    warehouse = create_warehouse(spark, data_dir, USERS)
    existing = (
        Extract(spark, data_dir)
        .read(USERS)
        .select("user_id", lit(False).alias("added"))
    )
    registration.seed_users(warehouse)
    registration.seed_users(warehouse)
    return (
        warehouse.read(USERS)
        .drop("user_password")
        .join(existing, "user_id", "left")
        .fillna({"added": True})
    )


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process registrations and return the status of each, with the new user id if accepted."""
    warehouse = create_warehouse(spark, data_dir, USERS)
    registration.register_users(warehouse, *read(spark, data_dir, REGISTRATIONS))
    return registration.registration_outcomes(warehouse)


def resolve_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and account for each login attempt without creating sessions."""
    results = sessions.resolve_logins(*read(spark, data_dir, LOGIN_ATTEMPTS, USERS))
    return results.select("request_id", "status", "user_id", "user_role")


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process login attempts and return the status of each, with the new session if successful."""
    warehouse = create_warehouse(spark, data_dir, SESSIONS)
    return sessions.open_sessions(
        warehouse, *read(spark, data_dir, LOGIN_ATTEMPTS, USERS), TOKEN_SECRET
    )


def replay_registrations_and_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each login attempt, based on the accounts registered at the time of the attempt."""
    warehouse = create_warehouse(spark, data_dir, USERS, SESSIONS)
    backlogs = read(spark, data_dir, REGISTRATIONS, LOGIN_ATTEMPTS)
    return sessions.replay_registrations_and_logins(warehouse, *backlogs, TOKEN_SECRET)


def close_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logout requests and return the sessions table."""
    warehouse = create_warehouse(spark, data_dir, SESSIONS)
    sessions.close_sessions(warehouse, *read(spark, data_dir, SESSION_REQUESTS))
    return warehouse.read(SESSIONS)


def expire_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_TIME
) -> DataFrame:
    """Close open sessions whose cookie expired by ``as_of`` and return all sessions."""
    return sessions.expire_sessions(create_warehouse(spark, data_dir, SESSIONS), as_of)


def archive_old_activity(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive sessions and visits older than ``cutoff`` and return both live and archived rows."""
    warehouse = create_warehouse(spark, data_dir, SESSIONS, VISITS)
    retention.archive_old_activity(warehouse, cutoff)

    def read_with_archive(
        live: Table, archive: Table, start_col: str, end_time: Column
    ) -> DataFrame:
        live_df = warehouse.read(live).withColumn("archived", lit(False))
        return live_df.union(
            warehouse.read(archive).withColumn("archived", lit(True))
        ).select(
            lit(live.name).alias("table_name"),
            col(*live.key).cast("string").alias("row_key"),
            "user_id",
            col(start_col).alias("started_at"),
            end_time.alias("ended_at"),
            "archived",
        )

    visits = read_with_archive(
        VISITS, retention.ARCHIVED_VISITS, "visit_time", lit(None)
    )
    return read_with_archive(
        SESSIONS, retention.ARCHIVED_SESSIONS, "session_start", col("session_end")
    ).union(visits)


def check_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each session check."""
    return authorization.check_sessions(
        *read(spark, data_dir, SESSION_REQUESTS, SESSIONS)
    )


def resolve_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each role lookup."""
    return authorization.resolve_roles(
        *read(spark, data_dir, SESSION_REQUESTS, SESSIONS, USERS)
    )


def gate_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and accounts allowed or denied by each endpoint's role check."""
    return authorization.gate_by_role(
        *read(spark, data_dir, PURCHASE_REQUESTS, PRODUCT_SUBMISSIONS, SESSIONS, USERS)
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in key columns."""
    return integrity.check_unique_keys(
        *read(spark, data_dir, USERS, SESSIONS, VISITS, PRODUCTS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids in sessions and visits that have no matching account."""
    return integrity.check_foreign_keys(*read(spark, data_dir, USERS, SESSIONS, VISITS))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find not-null and length violations in accounts, registrations and submissions."""
    return integrity.check_required_fields(
        *read(spark, data_dir, USERS, REGISTRATIONS, PRODUCT_SUBMISSIONS)
    )
