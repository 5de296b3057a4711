"""Boundary tests for reports, checked against hand-calculated results. All rows are synthetic."""

import math
from datetime import date, timedelta
from decimal import Decimal

from tests.shop import USER_ROWS
from tests.support import assert_same_rows, at, create_df, create_df_with_columns
from tradehall import schemas
from tradehall.analytics import activity, sales, security
from tradehall.catalog import reports
from tradehall.purchases.audit import double_purchases
from tradehall.purchases.messages import topic_delivery_health
from tradehall.streaming import alerts, spells


def day(offset: int) -> date:
    return at(days=offset).date()


def product(
    product_id: str,
    price: float = 1.0,
    created=at(),
    name: str = "Lamp",
    category: str = "Lighting",
) -> tuple:
    return product_id, name, None, category, price, 7, created, created


def sale(
    sell_id: str,
    sold_at,
    customer_id: int = 1,
    product_id: str = "lamp",
    price: float = 1.0,
) -> tuple:
    return sell_id, customer_id, product_id, price, 7, sold_at


def test_failed_login_bursts_use_inclusive_ten_minute_window(spark):
    def make_attempts(login: str, verified: bool, *timestamps) -> list[tuple]:
        return [(timestamp, login, verified) for timestamp in timestamps]

    window_end = at(minutes=10)
    after_window = at(minutes=10, microseconds=1)
    attempts = [
        *make_attempts("ann", False, at(), at(), at(), at(), window_end),
        *make_attempts("ann", True, window_end, after_window),
        *make_attempts("bo", False, at(), at(), at(), at(), after_window),
        *make_attempts("nobody", True, *[at()] * 6),
    ]
    attempts_df = create_df(
        spark,
        schemas.LOGIN_ATTEMPTS,
        [(i, *attempt) for i, attempt in enumerate(attempts)] * 2,
    )
    bursts_df = security.failed_login_bursts(
        attempts_df, create_df(spark, schemas.USERS, USER_ROWS)
    )
    assert_same_rows(
        bursts_df, [("ann", 5, 5, window_end, 1), ("nobody", 6, 6, at(), 0)]
    )


def test_peak_open_sessions_counts_overlap_across_midnight_but_not_adjacent_sessions(
    spark,
):
    intervals = [
        (at(hours=1), at(hours=2)),
        (at(hours=2), at(hours=24)),
        (at(hours=23), at(days=5)),
        (at(days=3), None),
        (at(hours=5), at(hours=5)),
        (None, at(hours=9)),
    ]
    sessions_df = create_df(
        spark,
        schemas.SESSIONS,
        [(str(i), 1, *interval) for i, interval in enumerate(intervals)],
    )
    expected = [
        (day(0), 3, 2, at(hours=23)),
        (day(1), 0, 1, at(days=1)),
        (day(3), 1, 1, at(days=3)),
    ]
    assert_same_rows(activity.peak_open_sessions(sessions_df), expected)


def test_funnel_window_ends_one_day_after_first_visit(spark):
    window_start = at(hours=6)
    window_end = at(hours=30)
    steps_by_user = {
        1: (window_end, window_end),
        2: (window_start, window_end + timedelta.resolution),
        3: (window_end, window_start),
        4: (at(hours=5), window_end),
    }
    funnel_df = activity.visit_login_purchase_funnel(
        create_df(
            spark,
            schemas.VISITS,
            [(user_id, user_id, window_start) for user_id in steps_by_user],
        ),
        create_df(
            spark,
            schemas.SESSIONS,
            [
                (str(user_id), user_id, login_time, None)
                for user_id, (login_time, _) in steps_by_user.items()
            ],
        ),
        create_df(
            spark,
            schemas.PURCHASES,
            [
                sale(str(user_id), purchase_time, user_id)
                for user_id, (_, purchase_time) in steps_by_user.items()
            ],
        ),
    )
    assert_same_rows(funnel_df, [(day(0), 4, 3, 1)])


def test_attribution_uses_latest_login_and_breaks_ties_by_lowest_token(spark):
    sessions = [
        ("a", 1, at(), None),
        ("c", 1, at(hours=1), None),
        ("b", 1, at(hours=1), at(hours=4)),
    ]
    purchases = [
        sale("early", at(seconds=-1)),
        sale("at once", at(hours=1)),
        sale("at logout", at(hours=4)),
    ]
    input_dfs = create_df(spark, schemas.PURCHASES, purchases), create_df(
        spark, schemas.SESSIONS, sessions
    )
    assert_same_rows(
        activity.purchase_session_attribution(*input_dfs),
        [
            ("early", 1, None, None, None),
            ("at once", 1, "b", 0, False),
            ("at logout", 1, "b", 10_800, True),
        ],
    )


def test_active_user_windows_span_seven_and_thirty_calendar_days(spark):
    visits_df = create_df(
        spark,
        schemas.VISITS,
        [(offset, offset, at(days=offset)) for offset in (0, 6, 7, 29, 30)],
    )
    active_users_df = activity.daily_active_users(
        visits_df, schemas.SESSIONS.empty(spark), schemas.PURCHASES.empty(spark)
    )
    expected = {0: (1, 1), 6: (2, 2), 7: (2, 3), 29: (1, 4), 30: (2, 4)}
    assert_same_rows(
        active_users_df,
        [(day(offset), 1, *counts, 1) for offset, counts in expected.items()],
    )


def test_double_purchases_flags_gaps_of_at_most_ten_seconds(spark):
    purchases = [
        sale("b", at()),
        sale("a", at()),
        sale("c", at(seconds=10)),
        sale("d", at(seconds=20, microseconds=1)),
    ]
    duplicates_df = double_purchases(create_df(spark, schemas.PURCHASES, purchases * 2))
    assert_same_rows(
        duplicates_df.select("sell_id", "previous_sell_id", "gap_ms"),
        [("b", "a", 0), ("c", "b", 10_000)],
    )


def test_monthly_statements_round_each_sale_and_keep_running_total(spark):
    prices = {"a": 1.005, "b": 1.005, "c": math.nan, "d": 1e15}
    purchases = [
        *(sale(sell_id, at(), price=price) for sell_id, price in prices.items()),
        sale("e", at(days=60), price=-0.5),
    ]
    assert_same_rows(
        sales.seller_monthly_statements(
            create_df(spark, schemas.PURCHASES, purchases * 2)
        ),
        [
            (7, date(2025, 3, 1), 4, 1, 1, Decimal("2.02"), Decimal("2.02")),
            (7, date(2025, 5, 1), 1, 1, 1, Decimal("-0.50"), Decimal("1.52")),
        ],
    )


def test_sale_before_listing_does_not_count_as_first_sale(spark):
    products = [product("a"), product("b"), product("c"), product("d", category="")]
    sale_hours = [("a", -1), ("a", 3), ("a", 9), ("b", 0), ("c", -1)]
    purchases = [
        sale(f"{product_id}{hour}", at(hours=hour), product_id=product_id)
        for product_id, hour in sale_hours
    ]
    input_dfs = create_df(spark, schemas.PRODUCTS, products), create_df(
        spark, schemas.PURCHASES, purchases
    )
    expected = [("Lighting", 3, 1, 2, 2 / 3, 1.5), ("", 1, 1, 0, 0.0, None)]
    assert_same_rows(sales.category_sell_through(*input_dfs), expected)


def test_price_history_starts_new_period_when_price_reverts(spark):
    daily_prices = [
        (0, 5.0),
        (0, math.nan),
        (1, 5.0),
        (2, math.nan),
        (3, math.nan),
        (4, 5.0),
    ]
    products_df = create_df(
        spark,
        schemas.PRODUCTS,
        [product("a", price, at(days=offset)) for offset, price in daily_prices],
    )
    assert_same_rows(
        reports.price_history(products_df),
        [
            ("a", 1, 5.0, at(), at(days=2)),
            ("a", 2, math.nan, at(days=2), at(days=4)),
            ("a", 3, 5.0, at(days=4), None),
        ],
    )


def test_price_at_exactly_twenty_times_lower_median_is_not_an_outlier(spark):
    reasons_by_price = {
        0.4: "low",
        0.5: None,
        10.0: None,
        11.0: None,
        200.0: None,
        201.0: "high",
    }
    reasons_by_price |= {0.0: "not_positive", -math.inf: "not_finite"}
    outliers_df = reports.price_outliers(
        create_df(
            spark,
            schemas.PRODUCTS,
            [product(str(price), price) for price in reasons_by_price],
        )
    )
    expected = [
        (price, 10.0, reason) for price, reason in reasons_by_price.items() if reason
    ]
    assert_same_rows(outliers_df.select("price", "category_median", "reason"), expected)


def test_repeated_listings_treats_oldest_as_original(spark):
    products = [
        product("c", name=" LAMP"),
        product("b", category="lighting "),
        product("a", created=at(days=1)),
        product("d", name="Lamp\t"),
    ]
    duplicates_df = reports.repeated_listings(
        create_df(spark, schemas.PRODUCTS, products * 2)
    )
    assert_same_rows(duplicates_df, [("a", 7, "b", 3), ("c", 7, "b", 3)])


def test_record_lateness_is_measured_against_all_earlier_offsets(spark):
    timestamps_by_offset = {
        3: at(seconds=9),
        4: at(seconds=1),
        7: at(seconds=2),
        9: at(seconds=9),
    }
    messages_df = create_df(
        spark,
        schemas.PURCHASE_MESSAGES,
        [
            (0, offset, timestamp, None)
            for offset, timestamp in timestamps_by_offset.items()
        ]
        * 2,
    )
    assert_same_rows(
        topic_delivery_health(messages_df), [(0, 4, 4, 3, 9, 3, 2, 2, 8_000)]
    )


def test_intervals_merge_across_gap_of_exactly_thirty_minutes(spark):
    after_max_gap = at(hours=6, microseconds=1)
    intervals = [
        (at(hours=-1), at(hours=5)),
        (at(), at()),
        (at(hours=5.5), at(hours=5.5)),
        (after_max_gap, after_max_gap),
    ]
    intervals_df = create_df_with_columns(
        spark,
        "user_id spell_start spell_end visit_count last_batch",
        [(1, *interval, 1, 0) for interval in intervals],
    )
    merged_df = spells.merge_intervals(intervals_df, spells.MAX_GAP).select(
        *spells.SPELL_COLUMNS
    )
    assert_same_rows(
        merged_df,
        [(1, at(hours=-1), at(hours=5.5), 3), (1, after_max_gap, after_max_gap, 1)],
    )


def test_alerts_on_requests_strictly_after_logout_and_within_one_day(spark):
    logouts = [(i, at(hours=i), "token", None, True) for i in (0, 1)]
    timestamps = [at(), at(hours=1), at(hours=25), at(hours=25, microseconds=1)]
    requests = [
        (request_id, timestamp, "token", "lamp", False)
        for request_id, timestamp in enumerate(timestamps)
    ]
    alerts_df = alerts.requests_after_logout(
        create_df(spark, alerts.TOKEN_USES, logouts + requests)
    )
    assert_same_rows(
        alerts_df.select("request_id", "logged_out_at"), [(1, at()), (2, at(hours=1))]
    )
