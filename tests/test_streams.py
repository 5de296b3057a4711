"""Streaming tests with out-of-order input, multiple batches, cross-batch duplicates and mid-batch failures.

All tokens and payloads are synthetic.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.awkward import generate_edge_case_tables
from tests.shop import CUSTOMER_ID, DESK, message
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    select,
    stopping,
)
from tradehall import schemas
from tradehall.accounts.registration import contested_logins
from tradehall.accounts.sessions import logged_out_sessions
from tradehall.catalog.submissions import submission_outcomes
from tradehall.plans.trial import TOKEN_SECRET, create_warehouse
from tradehall.purchases.checkout import purchase_outcomes
from tradehall.sources.extract import Extract, stream_files
from tradehall.sources.warehouse import MissingTableError, UnfinishedWriteError
from tradehall.streaming import aggregates, alerts, services, spells
from tradehall.streaming.runner import StreamRunner
from tradehall.table import Table


@dataclass(frozen=True)
class FileStreamHarness:
    """Manage file stream source directories and a runner that checkpoints under the same root."""

    spark: SparkSession
    home: Path

    @property
    def runner(self) -> StreamRunner:
        return StreamRunner(str(self.home / "checkpoint"))

    def folder(self, table: Table) -> Path:
        (self.home / table.name).mkdir(exist_ok=True)
        return self.home / table.name

    def stream(self, table: Table) -> DataFrame:
        return stream_files(self.spark, str(self.folder(table)), table)

    def deliver(self, table: Table, records: Iterable[Sequence]) -> None:
        staging_path = self.home / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(create_arrow_table(table, records), staging_path)
        staging_path.rename(self.folder(table) / staging_path.name)

    def feed_awkwardly(
        self,
        start_query: Callable[..., StreamingQuery],
        *tables: Table,
        stop_after: int = 1,
    ) -> None:
        """Stream the shuffled edge-case rows in two overlapping batches, interrupting and retrying the second.

        Then delete its commit marker from the checkpoint so that the completed batch is replayed.
        """
        records_by_table = {
            table: generate_edge_case_tables()[table] for table in tables
        }

        def run_query() -> None:
            start_query(self.runner, *map(self.stream, tables)).awaitTermination()

        for table, records in records_by_table.items():
            self.deliver(table, records[: len(records) // 2])
        run_query()
        for table, records in records_by_table.items():
            self.deliver(table, records[len(records) // 3 :])
        with stopping(stop_after), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_query()
        run_query()
        commit_marker = max(self.home.glob("checkpoint/commits/[0-9]"))
        commit_marker.unlink()
        commit_marker.with_name(f".{commit_marker.name}.crc").unlink(missing_ok=True)
        run_query()


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


def test_purchases_are_processed_and_published_exactly_once(
    spark, inbox, warehouse, topic, awkward_dir
):
    tables = Extract(spark, awkward_dir)
    inbox.feed_awkwardly(
        lambda runner, requests: services.stream_purchases(
            runner, warehouse, topic, requests, tables
        ),
        schemas.PURCHASE_REQUESTS,
        stop_after=2,
    )
    assert_same_rows(
        purchase_outcomes(warehouse),
        select(awkward_dir, "SELECT * FROM resolve_purchases"),
    )
    sent_ids = [(json.loads(row.payload)["sell_id"],) for row in topic.sent().collect()]
    assert_same_rows(
        sent_ids, select(awkward_dir, "SELECT sell_id FROM published_fields")
    )


def test_running_stream_reads_new_products_and_sessions_and_preserves_existing_outcomes(
    spark, inbox, shop, topic
):
    runner = replace(inbox.runner, interval=timedelta(milliseconds=100))
    query = services.stream_purchases(
        runner, shop, topic, inbox.stream(schemas.PURCHASE_REQUESTS)
    )
    try:
        early_requests = [(1, at(), "new", "lamp"), (2, at(), "customer", "stool")]
        inbox.deliver(schemas.PURCHASE_REQUESTS, early_requests)
        query.processAllAvailable()
        shop.append(
            schemas.SESSIONS,
            create_df(spark, schemas.SESSIONS, [("new", CUSTOMER_ID, at(), None)]),
        )
        shop.append(
            schemas.PRODUCTS, create_df(spark, schemas.PRODUCTS, [("stool", *DESK[1:])])
        )
        inbox.deliver(
            schemas.PURCHASE_REQUESTS, [*early_requests, (3, at(), "new", "stool")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        purchase_outcomes(shop).select("request_id", "status"),
        [(1, 401), (2, 400), (3, 200)],
    )


def test_submissions_are_processed_exactly_once(spark, inbox, awkward_dir):
    warehouse = create_warehouse(spark, awkward_dir, schemas.PRODUCTS)
    tables = Extract(spark, awkward_dir)
    inbox.feed_awkwardly(
        lambda runner, submissions: services.stream_products(
            runner, warehouse, submissions, tables
        ),
        schemas.PRODUCT_SUBMISSIONS,
    )
    assert_same_rows(
        submission_outcomes(warehouse),
        select(awkward_dir, "SELECT * FROM submit_products"),
    )


def test_documents_are_appended_exactly_once(spark, inbox, awkward_dir):
    warehouse = create_warehouse(spark, awkward_dir, schemas.PRODUCTS)
    inbox.feed_awkwardly(
        lambda runner, documents: services.stream_product_documents(
            runner, warehouse, documents
        ),
        schemas.PRODUCT_DOCUMENTS,
    )
    assert_same_rows(
        warehouse.read(schemas.PRODUCTS),
        select(awkward_dir, "SELECT * FROM ingest_products"),
    )


def test_stream_fails_to_start_when_table_is_missing(inbox, warehouse):
    with pytest.raises(MissingTableError):
        services.stream_products(
            inbox.runner, warehouse, inbox.stream(schemas.PRODUCT_SUBMISSIONS)
        )
    assert not Path(warehouse.location).exists()


def test_batch_is_retried_during_concurrent_table_overwrite(inbox):
    attempts = []

    def process_batch(batch: DataFrame, _: int) -> None:
        attempts.append(batch.count())
        if len(attempts) < 3:
            raise UnfinishedWriteError

    inbox.deliver(schemas.VISITS, [(1, 1, at())])
    with pytest.raises(StreamingQueryException, match="UnfinishedWriteError"):
        replace(inbox.runner, patience=timedelta(0)).start(
            inbox.stream(schemas.VISITS), process_batch
        ).awaitTermination()
    inbox.runner.start(inbox.stream(schemas.VISITS), process_batch).awaitTermination()
    assert attempts == [1, 1, 1]


def test_logins_stay_unique_and_ids_consecutive(spark, inbox, awkward_dir):
    warehouse = create_warehouse(spark, awkward_dir, schemas.USERS)
    inbox.feed_awkwardly(
        lambda runner, registrations: services.stream_registrations(
            runner, warehouse, registrations
        ),
        schemas.REGISTRATIONS,
    )
    for columns in (["user_login", "eligible_requests"], ["user_id"]):
        expected = select(awkward_dir, f"SELECT {', '.join(columns)} FROM new_accounts")
        assert_same_rows(contested_logins(warehouse).select(*columns), expected)


def test_late_logout_never_moves_session_end_earlier(spark, inbox, awkward_dir):
    warehouse = create_warehouse(spark, awkward_dir, schemas.SESSIONS)
    inbox.feed_awkwardly(
        lambda runner, requests: services.stream_logouts(runner, warehouse, requests),
        schemas.SESSION_REQUESTS,
    )
    assert_same_rows(
        logged_out_sessions(warehouse),
        select(awkward_dir, "SELECT * FROM stream_logouts"),
    )


def test_session_stream_opens_each_session_once_and_applies_logouts(
    spark, inbox, awkward_dir
):
    warehouse = create_warehouse(spark, awkward_dir, schemas.USERS, schemas.SESSIONS)
    inbox.feed_awkwardly(
        lambda runner, *streams: services.stream_sessions(
            runner, warehouse, *streams, TOKEN_SECRET
        ),
        schemas.LOGIN_ATTEMPTS,
        schemas.SESSION_REQUESTS,
        stop_after=2,
    )
    assert_same_rows(
        warehouse.read(schemas.SESSIONS),
        select(awkward_dir, "SELECT * FROM stream_sessions"),
    )


def test_archive_keeps_earliest_record_even_if_it_arrives_last(
    spark, inbox, awkward_dir
):
    warehouse = create_warehouse(spark, awkward_dir, schemas.PURCHASES)
    [(sell_id,)] = select(awkward_dir, "SELECT max(sell_id) FROM unarchived")
    inbox.deliver(schemas.PURCHASE_MESSAGES, [(9, 0, at(days=400), message(sell_id))])

    def start_query(runner: StreamRunner, records: DataFrame) -> StreamingQuery:
        return services.stream_purchase_archive(runner, warehouse, records)

    start_query(
        inbox.runner, inbox.stream(schemas.PURCHASE_MESSAGES)
    ).awaitTermination()
    inbox.feed_awkwardly(start_query, schemas.PURCHASE_MESSAGES)
    expected = select(
        awkward_dir, "SELECT * EXCLUDE (inserted) FROM merge_purchase_messages"
    )
    assert_same_rows(warehouse.read(schemas.PURCHASES), expected)


def test_seller_revenue_counts_each_sale_once_by_event_date(
    inbox, warehouse, awkward_dir
):
    inbox.feed_awkwardly(
        lambda runner, sales: aggregates.stream_seller_revenue(
            runner, warehouse, sales
        ),
        schemas.PURCHASES,
        stop_after=0,
    )
    expected = select(awkward_dir, "SELECT * FROM stream_seller_revenue")
    assert_same_rows(
        warehouse.read(aggregates.SELLER_REVENUE), expected, tolerance=1e-9
    )


def test_seller_revenue_includes_arbitrarily_late_sales(inbox, warehouse):
    for sell_id, day in (("first", 0), ("recent", 400), ("late", 0)):
        inbox.deliver(schemas.PURCHASES, [(sell_id, 1, "lamp", 2.0, 7, at(days=day))])
        aggregates.stream_seller_revenue(
            inbox.runner, warehouse, inbox.stream(schemas.PURCHASES)
        ).awaitTermination()
    totals = warehouse.read(aggregates.SELLER_REVENUE).select("last_sale", "units")
    assert_same_rows(totals, [(at(), 2), (at(days=400), 1)])


def test_trending_products_count_each_request_once(inbox, warehouse, awkward_dir):
    inbox.feed_awkwardly(
        lambda runner, requests: aggregates.stream_trending_products(
            runner, warehouse, requests
        ),
        schemas.PURCHASE_REQUESTS,
        stop_after=0,
    )
    expected = select(awkward_dir, "SELECT * FROM stream_trending_products")
    assert_same_rows(warehouse.read(aggregates.TRENDING_PRODUCTS), expected)


def test_late_visit_does_not_rewrite_other_week_partitions(spark, warehouse):
    visits = [(week, 1, at(weeks=week)) for week in range(4)]
    warehouse.create(spells.VISIT_SPELLS)
    spells.add_visits(warehouse, create_df(spark, schemas.VISITS, visits), batch=0)
    original_files = set(warehouse.read(spells.VISIT_SPELLS).inputFiles())
    spells.add_visits(
        warehouse, create_df(spark, schemas.VISITS, [(9, 1, at(minutes=5))]), batch=1
    )

    stored = warehouse.read(spells.VISIT_SPELLS).select(*spells.SPELL_COLUMNS)
    assert_same_rows(
        stored,
        [
            (1, at(), at(minutes=5), 2),
            *((1, visit_time, visit_time, 1) for _, _, visit_time in visits[1:]),
        ],
    )
    assert len(original_files & set(stored.inputFiles())) == 3


def test_late_visits_extend_and_merge_session_windows(inbox, warehouse, awkward_dir):
    inbox.feed_awkwardly(
        lambda runner, visits: spells.stream_visit_spells(runner, warehouse, visits),
        schemas.VISITS,
        stop_after=0,
    )
    stored = warehouse.read(spells.VISIT_SPELLS).select(*spells.SPELL_COLUMNS)
    assert_same_rows(stored, select(awkward_dir, "SELECT * FROM stream_visit_spells"))


def test_logout_alert_is_emitted_once_regardless_of_arrival_order(
    inbox, warehouse, awkward_dir
):
    inbox.feed_awkwardly(
        lambda runner, *streams: alerts.stream_requests_after_logout(
            runner, warehouse, *streams
        ),
        schemas.PURCHASE_REQUESTS,
        schemas.SESSION_REQUESTS,
    )
    expected = select(awkward_dir, "SELECT * FROM stream_requests_after_logout")
    assert_same_rows(warehouse.read(alerts.LOGOUT_ALERTS), expected)
