"""Tests for the purchase jobs. All tokens and malformed payloads are synthetic."""

import json
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.shop import CUSTOMER_ID, DESK, SELLER_ID, message
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    create_df,
    run_sql,
    run_with_interruptions,
    select,
    settings,
    count_shuffled_rows,
    stopping,
)
from tradehall.purchases import archive, checkout, messages, queries, reconciliation
from tradehall.schemas import (
    MESSAGE_FIELDS,
    PRODUCTS,
    PURCHASE_MESSAGES,
    PURCHASE_REQUESTS,
    PURCHASES,
    SESSIONS,
    USERS,
)

# (session token, product id, expected status), in the order the request checks run.
REQUEST_CASES = [
    (None, None, 422),
    ("", "lamp", 401),
    ("unknown", "gone", 401),
    ("orphan", "gone", 404),
    ("admin", "gone", 403),
    ("customer", "LAMP", 400),
    ("customer", "lamp", 200),
    ("ended", "lamp", 200),
]


def create_requests_df(spark, cases):
    return create_df(
        spark,
        PURCHASE_REQUESTS,
        [
            (request_id, at(hours=request_id), *case[:2])
            for request_id, case in enumerate(cases)
        ],
    )


def create_topic_records_df(spark, payloads):
    """Create one record per payload in topic partition 0, spaced an hour apart."""
    return create_df(
        spark,
        PURCHASE_MESSAGES,
        [
            (0, offset, at(hours=offset), payload)
            for offset, payload in enumerate(payloads)
        ],
    )


def read_lookup_tables(warehouse) -> list:
    return [warehouse.read(table) for table in (SESSIONS, USERS, PRODUCTS)]


def get_sent_ids(topic) -> list[str]:
    return sorted(json.loads(row.payload)["sell_id"] for row in topic.sent().collect())


def make_lamp_sale(sell_id: str, record_time) -> tuple:
    return sell_id, CUSTOMER_ID, "lamp", 20.0, SELLER_ID, record_time


def test_first_failed_check_sets_status_and_first_listing_sets_price(spark, shop):
    outcomes = checkout.resolve_purchases(
        create_requests_df(spark, REQUEST_CASES), *read_lookup_tables(shop)
    )
    expected = [
        (request_id, status, 20.0 if status == 200 else None)
        for request_id, (_, _, status) in enumerate(REQUEST_CASES)
    ]
    assert_same_rows(outcomes.select("request_id", "status", "price"), expected)


def test_messages_match_schema_fields_and_order(spark, data_dir):
    published = queries.publish_purchases(spark, data_dir).collect()
    expected = select(data_dir, "SELECT * FROM published_fields")
    assert_same_rows([row[:5] for row in published], expected)
    payloads = [json.loads(row.payload) for row in published]
    assert all(
        list(payload) == [field.name for field in MESSAGE_FIELDS]
        for payload in payloads
    )
    assert_same_rows(
        [
            tuple((payload | {"price": float(payload["price"])}).values())
            for payload in payloads
        ],
        expected,
    )


def test_interrupted_publisher_sends_or_rejects_each_request_exactly_once(
    spark, shop, topic
):
    requests = create_requests_df(spark, REQUEST_CASES)
    run_with_interruptions(
        lambda: checkout.publish_purchases(
            shop, topic, requests.union(requests), *read_lookup_tables(shop)
        )
    )
    outcomes = sorted(checkout.purchase_outcomes(shop).collect())
    assert [outcome.status for outcome in outcomes] == [
        status for _, _, status in REQUEST_CASES
    ]
    assert get_sent_ids(topic) == sorted(
        outcome.sell_id for outcome in outcomes if outcome.status == 200
    )


def test_decode_messages_validates_types_against_producer_schema(spark):
    expected_reasons = {
        message("s", price=3, extra=[1]): None,
        message("s")[:-1]: "payload is not a JSON object",
        message(5): "sell_id is not a string",
        message("s", product_id=None): "product_id is not a string",
        message("s", customer_id="1"): "customer_id is not a 64-bit integer",
        message("s", customer_id=1.0): "customer_id is not a 64-bit integer",
        message("s", seller_id=2**63): "seller_id is not a 64-bit integer",
        message("s", price="1.5"): "price is not a finite number",
        message("s", price=10**400): "price is not a finite number",
    }
    assert_same_rows(
        messages.decode_messages(
            create_topic_records_df(spark, expected_reasons)
        ).select("payload", "reason"),
        expected_reasons.items(),
    )


def test_interrupted_merge_inserts_each_sale_once_and_preserves_archived_sales(
    spark, warehouse
):
    archived = make_lamp_sale("old", at(days=60))
    warehouse.append(PURCHASES, create_df(spark, PURCHASES, [archived]))
    records = create_topic_records_df(
        spark,
        [message("new"), message("new", price=1), message("old", price=1), "ping"],
    )
    run_with_interruptions(lambda: archive.merge_purchase_messages(warehouse, records))
    assert_same_rows(warehouse.read(PURCHASES), [archived, make_lamp_sale("new", at())])
    assert_same_rows(
        warehouse.read(messages.REJECTED_MESSAGES).drop("reason"),
        [(0, 3, at(hours=3), "ping")],
    )


def test_monthly_reload_overwrites_only_that_month(spark, shop):
    def build_facts(sales: list[tuple], month: date | None = None) -> None:
        archive.build_purchase_facts(
            shop,
            create_df(spark, PURCHASES, sales),
            shop.read(PRODUCTS),
            shop.read(USERS),
            month,
        )

    build_facts([make_lamp_sale("march", at()), make_lamp_sale("april", at(days=23))])
    build_facts(
        [
            make_lamp_sale("late march", at(days=23, seconds=-1)),
            make_lamp_sale("ignored", at(days=23)),
        ],
        date(2025, 3, 15),
    )
    facts = shop.read(archive.PURCHASE_FACTS).select(
        "sell_id", "sale_month", "customer_login"
    )
    assert_same_rows(
        facts,
        [("late march", date(2025, 3, 1), "ann"), ("april", date(2025, 4, 1), "ann")],
    )


def test_only_unpublished_sales_are_resent(spark, shop, topic):
    requests = create_requests_df(
        spark, [*[("customer", "lamp")] * 3, ("customer", "desk"), ("seller", "desk")]
    )
    sell_ids = [
        row.sell_id
        for row in sorted(
            checkout.resolve_purchases(requests, *read_lookup_tables(shop)).collect()
        )
    ]
    truncated_payload = message(sell_ids[3], product_id=DESK[0])[:-1]
    delivered = create_topic_records_df(
        spark,
        [
            message(sell_ids[0]),
            *[message("drawn at random")] * 2,
            truncated_payload,
            None,
        ],
    )

    unpublished = reconciliation.resend_unpublished_purchases(
        shop, topic, requests, delivered, *read_lookup_tables(shop)
    )
    assert_same_rows(unpublished.select("request_id"), [(2,), (3,)])
    assert get_sent_ids(topic) == sorted(sell_ids[2:4])


def test_reconciliation_uses_stored_outcomes_instead_of_current_catalog(
    spark, shop, topic
):
    requests = create_requests_df(spark, [("customer", "stool"), ("customer", "desk")])
    with stopping(after_writes=2), pytest.raises(Stopped):
        checkout.publish_purchases(shop, topic, requests, *read_lookup_tables(shop))
    shop.replace(PRODUCTS, create_df(spark, PRODUCTS, [("stool", *DESK[1:])]))

    null_payload_records = create_topic_records_df(spark, [None] * 5)
    unpublished = reconciliation.resend_unpublished_purchases(
        shop, topic, requests, null_payload_records, *read_lookup_tables(shop)
    )
    assert_same_rows(unpublished.select("product_id", "price"), [("desk", 99.5)])
    assert get_sent_ids(topic) == [unpublished.first().sell_id]


def test_request_outside_topic_time_range_is_reported_but_not_resent(
    spark, shop, topic
):
    requests = create_requests_df(spark, [("customer", "lamp")] * 3)
    records = create_topic_records_df(spark, [None] * 2)
    unpublished = reconciliation.resend_unpublished_purchases(
        shop, topic, requests, records, *read_lookup_tables(shop)
    )
    assert_same_rows(
        unpublished.select("request_id", "checkable"),
        [(0, True), (1, False), (2, False)],
    )
    assert get_sent_ids(topic) == [unpublished.filter("checkable").first().sell_id]


def test_message_with_unknown_id_matches_latest_preceding_unmatched_sale(
    spark, data_dir
):
    unmatched_sales = defaultdict(list)
    events_sql = (
        "SELECT * FROM sales_and_deliveries ORDER BY happened_at, request_id NULLS LAST"
    )
    _, events = run_sql(data_dir, events_sql, purchase_messages="*purchase_messages")
    for customer, product, request_id, event_time in events:
        if request_id is None:
            del unmatched_sales[customer, product][-1:]
        else:
            unmatched_sales[customer, product].append((customer, product, event_time))
    unpublished = queries.find_unpublished_purchases(spark, data_dir).select(
        "customer_id", "product_id", "received_at"
    )
    assert_same_rows(
        unpublished, [sale for stack in unmatched_sales.values() for sale in stack]
    )


def test_message_may_precede_request_only_within_clock_skew(spark):
    request_times = {1: at(seconds=60), 2: at(hours=1, seconds=61)}
    sales = [
        (customer, received_at, customer, "lamp", f"sale-{customer}", 20.0, SELLER_ID)
        for customer, received_at in request_times.items()
    ]
    records = create_topic_records_df(
        spark,
        [message("foreign-1", customer_id=1), message("foreign-2", customer_id=2)],
    )
    assert_same_rows(
        reconciliation.find_unpublished_sales(
            create_df(spark, checkout.SALES, sales), records
        ),
        sales[1:],
    )


def test_high_volume_customer_sales_and_messages_are_matched_in_lifo_order(
    spark, either_size
):
    rng = random.Random(6)
    sales = []
    records = []
    unmatched_sales = defaultdict(list)
    for minute in range(200):
        customer = rng.choice([1, 1, 1, 2, 3])
        if rng.random() < 0.5:
            sales.append(
                (
                    minute,
                    at(minutes=minute),
                    customer,
                    "lamp",
                    f"sale-{minute}",
                    20.0,
                    SELLER_ID,
                )
            )
            unmatched_sales[customer].append(sales[-1])
        else:
            records.append(
                (
                    0,
                    minute,
                    at(minutes=minute),
                    message(f"foreign-{minute}", customer_id=customer),
                )
            )
            del unmatched_sales[customer][-1:]

    inputs = create_df(spark, checkout.SALES, sales), create_df(
        spark, PURCHASE_MESSAGES, records
    )
    unpublished = reconciliation.find_unpublished_sales(
        *inputs, clock_skew=timedelta(0)
    )
    assert_same_rows(
        unpublished, [sale for stack in unmatched_sales.values() for sale in stack]
    )


def test_matching_shuffles_each_sale_or_message_at_most_three_times(spark):
    sales = [
        (customer, at(), customer, "lamp", f"sale-{customer}", 20.0, SELLER_ID)
        for customer in range(2_000)
    ]
    payloads = [
        message(
            f"sale-{customer}" if customer % 2 else f"foreign-{customer}",
            customer_id=customer,
        )
        for customer in range(3, 2_000)
    ]
    inputs = create_df(spark, checkout.SALES, sales), create_topic_records_df(
        spark, payloads
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: assert_same_rows(
                reconciliation.find_unpublished_sales(*inputs), sales[:3]
            ),
        )
    assert shuffled_rows <= 3 * (len(sales) + len(payloads))


def test_duplicate_sale_rows_match_together_and_null_keys_never_match(
    spark, either_size
):
    keys = [
        (1, "settled"),
        (1, "settled"),
        (2, "lost"),
        (2, "lost"),
        (3, None),
        (None, "nobody's"),
    ]
    sales = [
        (7, at(), customer, "lamp", sell_id, 20.0, SELLER_ID)
        for customer, sell_id in keys
    ]
    records = create_topic_records_df(
        spark,
        [message("foreign-1", customer_id=1), message("foreign-3", customer_id=3)],
    )
    unpublished = reconciliation.find_unpublished_sales(
        create_df(spark, checkout.SALES, sales), records.union(records)
    )
    assert_same_rows(unpublished, sales[2:])
