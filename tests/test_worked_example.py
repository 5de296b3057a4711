"""Check reports against hand-computed results for a small synthetic marketplace dataset."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from tests.shop import (
    ADMIN_ID,
    DESK,
    LAMP,
    PRODUCT_ROWS,
    SESSION_ROWS,
    USER_ROWS,
    document,
)
from tests.support import assert_same_rows, at, write_extract
from tradehall import schemas
from tradehall.accounts import queries as accounts
from tradehall.analytics import affinity
from tradehall.analytics import queries as analytics
from tradehall.catalog import queries as catalog
from tradehall.functions import times
from tradehall.purchases import queries as purchases

SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)

SALES = [
    ("s1", 1, "lamp", 20.0, 2, at()),
    ("s2", 1, "desk", 99.5, 2, at(hours=1)),
    ("s3", 1, "lamp", 25.0, 2, at(days=1)),
    ("s4", 1, "desk", 99.5, 9, at(days=1)),
    ("s5", 2, "lamp", 20.0, 2, at()),
    ("s6", 8, "gone", -1.0, 2, at(days=1)),
]
REQUESTS = [
    (1, at(), "customer", "lamp"),
    (2, at(minutes=59), "ended", "lamp"),
    (3, at(), "customer", " LAMP"),
    (4, at(), "seller", "desk"),
    (5, at(days=1), "customer", "desk"),
    (6, at(days=1), "customer", "stool"),
    (7, at(days=2), "", "stool"),
]
TABLES = {
    schemas.USERS: [*USER_ROWS, (3, " Ann", "hash", "customer")],
    schemas.SESSIONS: SESSION_ROWS,
    schemas.VISITS: [(1, 1, at()), (2, 77, None), (3, 77, at()), (3, 77, at())],
    schemas.PRODUCTS: PRODUCT_ROWS,
    schemas.PURCHASES: SALES * 2,
    schemas.PURCHASE_REQUESTS: REQUESTS * 2,
    schemas.PRODUCT_SUBMISSIONS: [(1, at(), "customer", "Chair", "", "Seats", 1.0)],
    schemas.PRODUCT_DOCUMENTS: [(1, at(days=2), document("stool", price=5))],
    schemas.REGISTRATIONS: [(1, at(hours=1), "dee", "hash", "seller")],
    schemas.LOGIN_ATTEMPTS: [
        (1, at(), "dee", True),
        (2, at(hours=1), "dee", True),
        (3, at(), "bo", True),
        (4, at(), "bo", None),
    ],
    schemas.SESSION_REQUESTS: [
        (request_id, at(), "get_user_role", token)
        for request_id, token in enumerate(["", "Seller", "orphan", "ended"])
    ],
}

EXPECTED_RESULTS = {
    purchases.audit_purchases: [
        ("s3", "price_differs", "lamp", 1),
        ("s4", "seller_differs", "desk", 1),
        ("s4", "unknown_seller", "desk", 1),
        ("s5", "not_a_customer", "lamp", 2),
        ("s6", "unknown_product", "gone", 8),
        ("s6", "unknown_customer", "gone", 8),
    ],
    purchases.unmatched_requests: [
        (" LAMP", 1, 1, at(), at(), True),
        ("stool", 1, 1, at(days=1), at(days=1), False),
    ],
    purchases.stale_session_requests: [
        (2, 1, at(minutes=59), at(days=-20, hours=1), "ended"),
        (5, 1, at(days=1), at(days=1), "expired"),
    ],
    purchases.purchase_outcomes_hourly: [
        (at(), 200, 2, 2, 0.5),
        (at(), 400, 1, 1, 0.25),
        (at(), 403, 1, 1, 0.25),
        (at(days=1), 200, 1, 1, 0.5),
        (at(days=1), 400, 1, 1, 0.5),
        (at(days=2), 401, 1, 0, 1.0),
    ],
    purchases.replay_catalog_and_purchases: [
        *(
            (req_id, "listed", at(days=-30), price, 2)
            for req_id, price in ((1, 20.0), (2, 20.0), (4, 99.5), (5, 99.5))
        ),
        (3, "unknown", None, None, None),
        (6, "not_yet_listed", at(days=2), None, None),
        (7, "listed", at(days=2), 5.0, 2),
    ],
    accounts.replay_registrations_and_logins: [
        (1, 400, None, None, None),
        (2, 200, ADMIN_ID + 1, "seller", True),
        (3, 200, 2, "seller", False),
        (4, 422, None, None, None),
    ],
    accounts.gate_by_role: [
        ("purchase", "customer", 200, 5, 1),
        ("purchase", "seller", 403, 1, 1),
        ("purchase", None, 401, 1, 0),
        ("add_product", "customer", 403, 1, 1),
    ],
    accounts.resolve_roles: [
        (0, 401, "no_token", None),
        (1, 401, "no_session", None),
        (2, 404, "no_user", None),
        (3, 200, "ok", "customer"),
    ],
    accounts.check_foreign_keys: [
        ("sessions", 404, 1, at(), at()),
        ("visits", 77, 2, at(), at()),
    ],
    catalog.lookup_products: [(*LAMP, 2, 2), (*DESK, 1, 2)],
    analytics.user_sessions: [
        (1, "ann", "customer", "customer", at(), None),
        (1, "ann", "customer", "ended", at(days=-20), at(days=-20, hours=1)),
        (2, "bo", "seller", "seller", at(), None),
        (3, " Ann", "customer", None, None, None),
        (ADMIN_ID, "cy", "admin", "admin", None, None),
    ],
    analytics.lookalike_logins: [(1, "ann", "ann", 1, 2), (3, " Ann", "ann", 1, 2)],
    analytics.customer_profiles: [
        (1, 4, 244.0, at(), at(days=1), ""),
        (3, 0, 0.0, None, None, None),
    ],
    analytics.category_revenue_rollup: [
        ("day", "Lighting", SUNDAY, 2, 2, 40.0),
        ("day", "Lighting", MONDAY, 1, 1, 25.0),
        ("day", "", SUNDAY, 1, 1, 99.5),
        ("day", "", MONDAY, 1, 1, 99.5),
        ("day", None, MONDAY, 1, 1, -1.0),
        ("category", "Lighting", None, 3, 2, 65.0),
        ("category", "", None, 2, 1, 199.0),
        ("category", None, None, 1, 1, -1.0),
        ("all", None, None, 6, 3, 263.0),
    ],
    analytics.top_products_per_category: [
        ("Lighting", 1, "lamp", "Lamp", 3, 1.0),
        ("", 1, "desk", "Desk", 2, 1.0),
    ],
    analytics.buyer_cohort_retention: [
        (date(2025, 3, 3), 0, 2, 2, 1.0),
        (date(2025, 3, 3), 1, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
    ],
    analytics.copurchase_groups: [
        ("desk", "desk", 2),
        ("lamp", "desk", 2),
        ("gone", "gone", 1),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("example"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, example_dir, query):
    assert_same_rows(query(spark, example_dir), EXPECTED_RESULTS[query])


def test_100k_products_copurchased_twice_form_one_group(spark):
    purchases_df = spark.range(200_000).select(
        lit(1).alias("customer_id"),
        (col("id") % 100_000).cast("string").alias("product_id"),
        when(col("id") < 100_000, times.literal(at()))
        .otherwise(times.literal(at(days=1)))
        .alias("record_time"),
    )
    groups = (
        affinity.copurchase_groups(purchases_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_same_rows(groups, [("0", 100_000, 100_000)])
