"""Compaction of the small files that each streaming micro-batch adds to the warehouse."""

from tradehall.accounts import migration, registration, retention, sessions
from tradehall.accounts.rules import CONSTRAINTS
from tradehall.analytics import sketches
from tradehall.catalog import documents, ledger, maintenance, search, submissions
from tradehall.models import categories, jobs
from tradehall.purchases import archive, checkout, messages
from tradehall.schemas import (
    SESSIONS,
    STORED_PRODUCTS,
    STORED_PURCHASES,
    STORED_USERS,
    VISITS,
)
from tradehall.sources.compaction import TARGET_FILE_BYTES, compact
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import Warehouse
from tradehall.streaming import aggregates, alerts, spells

# Every table that a job may have written, with its full schema.
TABLES = (
    STORED_USERS,
    SESSIONS,
    VISITS,
    STORED_PRODUCTS,
    STORED_PURCHASES,
    *map(migration.refused_rows, CONSTRAINTS),
    registration.REJECTED_REGISTRATIONS,
    sessions.REJECTED_LOGINS,
    sessions.LOGOUTS,
    retention.ARCHIVED_SESSIONS,
    retention.ARCHIVED_VISITS,
    ledger.APPLIED_DOCUMENTS,
    ledger.APPLIED_SUBMISSIONS,
    search.SEARCH_INDEX,
    documents.VALID_DOCUMENTS,
    documents.REJECTED_DOCUMENTS,
    submissions.REJECTED_SUBMISSIONS,
    maintenance.SHADOWED_PRODUCTS,
    maintenance.PRODUCTS_IN_CENTS,
    maintenance.INVALID_PRICES,
    checkout.SALES,
    checkout.REFUSED_PURCHASES,
    messages.REJECTED_MESSAGES,
    archive.PURCHASE_FACTS,
    aggregates.SELLER_REVENUE,
    aggregates.TRENDING_PRODUCTS,
    alerts.TOKEN_USES,
    alerts.LOGOUT_ALERTS,
    spells.VISIT_SPELLS,
    sketches.BUYER_SKETCHES,
    categories.CATEGORY_MODEL,
    jobs.MODEL_QUALITY,
)


def compact_tables(
    warehouse: Warehouse, topic: Topic, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in every table, including the topic's. Must not run concurrently with other writers."""
    for store, table in [
        *((warehouse, table) for table in TABLES),
        (topic.store, topic.messages),
    ]:
        if store.exists(table):
            compact(store, table, target_file_bytes)
