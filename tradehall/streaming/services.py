"""Structured Streaming versions of the request handlers.

Each stream passes its micro-batches to the corresponding batch job. Those jobs are idempotent, so duplicate
rows and replayed batches need no streaming state, and batch and streaming runs can alternate on the same
warehouse. Tables are re-read for every micro-batch to pick up new rows; they are read from the warehouse
unless another ``source`` is given.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from tradehall.accounts.registration import register_users
from tradehall.accounts.sessions import close_sessions, open_sessions
from tradehall.catalog.loading import ingest_products
from tradehall.catalog.submissions import submit_products
from tradehall.purchases.archive import upsert_purchase_messages
from tradehall.purchases.checkout import publish_purchases
from tradehall.schemas import PRODUCTS, PURCHASES, SESSIONS, USERS
from tradehall.sources.extract import TableSource
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import Warehouse
from tradehall.streaming.runner import StreamRunner


def stream_purchases(
    runner: StreamRunner,
    warehouse: Warehouse,
    topic: Topic,
    purchase_requests: DataFrame,
    source: TableSource | None = None,
    require_open: bool = False,
) -> StreamingQuery:
    """Start a stream that authorizes, prices and publishes each purchase request exactly once."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        tables = map((source or warehouse).read, (SESSIONS, USERS, PRODUCTS))
        publish_purchases(warehouse, topic, batch_df, *tables, require_open)

    return runner.start(purchase_requests, process_batch)


def stream_products(
    runner: StreamRunner,
    warehouse: Warehouse,
    product_submissions: DataFrame,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Start a stream that appends each submitted product to the catalog exactly once."""
    warehouse.require(PRODUCTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        submit_products(
            warehouse, batch_df, *map((source or warehouse).read, (SESSIONS, USERS))
        )

    return runner.start(product_submissions, process_batch)


def stream_product_documents(
    runner: StreamRunner, warehouse: Warehouse, product_documents: DataFrame
) -> StreamingQuery:
    """Start a stream that appends each valid JSON product document to the catalog exactly once."""
    warehouse.require(PRODUCTS)
    return runner.start(
        product_documents, lambda batch_df, _: ingest_products(warehouse, batch_df)
    )


def stream_registrations(
    runner: StreamRunner, warehouse: Warehouse, registrations: DataFrame
) -> StreamingQuery:
    """Start a stream that registers users, keeping logins unique and IDs consecutive."""
    warehouse.require(USERS)
    return runner.start(
        registrations, lambda batch_df, _: register_users(warehouse, batch_df)
    )


def stream_logins(
    runner: StreamRunner,
    warehouse: Warehouse,
    login_attempts: DataFrame,
    token_secret: str,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Start a stream that opens exactly one session for each verified login attempt."""
    warehouse.require(SESSIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        open_sessions(
            warehouse, batch_df, (source or warehouse).read(USERS), token_secret
        )

    return runner.start(login_attempts, process_batch)


def stream_logouts(
    runner: StreamRunner, warehouse: Warehouse, session_requests: DataFrame
) -> StreamingQuery:
    """Start a stream that updates session end times from logout requests."""
    warehouse.require(SESSIONS)
    return runner.start(
        session_requests, lambda batch_df, _: close_sessions(warehouse, batch_df)
    )


def stream_sessions(
    runner: StreamRunner,
    warehouse: Warehouse,
    login_attempts: DataFrame,
    session_requests: DataFrame,
    token_secret: str,
    source: TableSource | None = None,
) -> StreamingQuery:
    """Process logins and logouts in one stream, since the sessions table can have only one writer."""
    warehouse.require(SESSIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        attempts_df = batch_df.filter(isnull("endpoint")).select(
            *login_attempts.columns
        )
        open_sessions(
            warehouse, attempts_df, (source or warehouse).read(USERS), token_secret
        )
        close_sessions(warehouse, batch_df)

    return runner.start(
        login_attempts.unionByName(session_requests, allowMissingColumns=True),
        process_batch,
    )


def stream_purchase_archive(
    runner: StreamRunner, warehouse: Warehouse, purchase_messages: DataFrame
) -> StreamingQuery:
    """Start a stream that upserts the purchases topic into the archive, deduplicating redelivered messages."""
    warehouse.require(PURCHASES)
    return runner.start(
        purchase_messages,
        lambda batch_df, _: upsert_purchase_messages(warehouse, batch_df),
    )
