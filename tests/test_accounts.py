"""Tests for the account jobs. All logins, tokens and password hashes are synthetic."""

import pytest

from tests.shop import ADMIN_ID, CUSTOMER_ID, SECRET, SESSION_ROWS, USER_ROWS
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    run_with_interruptions,
    stopping,
    write_extract,
)
from tradehall.accounts import migration, registration, retention, sessions
from tradehall.catalog.loading import SEED_PRODUCTS
from tradehall.functions.ids import hmac_uuid
from tradehall.plans.boot import boot
from tradehall.schemas import (
    INITIAL_PRODUCTS,
    LOGIN_ATTEMPTS,
    REGISTRATIONS,
    SESSION_REQUESTS,
    SESSIONS,
    USERS,
    VISITS,
)
from tradehall.sources.extract import Extract


def test_interrupted_boot_completes_on_retry(warehouse):
    run_with_interruptions(lambda: boot(warehouse, password_hashes={"a": "hash-a"}))
    assert_same_rows(
        warehouse.read(USERS),
        [
            (1, "a", "hash-a", "customer"),
            (2, "b", registration.LOCKED_PASSWORD_HASH, "seller"),
        ],
    )
    assert_same_rows(warehouse.read(INITIAL_PRODUCTS), SEED_PRODUCTS)
    warehouse.require(SESSIONS, VISITS)


def test_seed_users_preserves_existing_default_login(spark, warehouse):
    existing_users = [(7, "a", "own", "admin"), (3, "B", "own", "seller")]
    warehouse.append(USERS, create_df(spark, USERS, existing_users))
    registration.seed_users(warehouse, {"a": "hash-a", "b": "hash-b"})
    assert_same_rows(
        warehouse.read(USERS), [*existing_users, (8, "b", "hash-b", "seller")]
    )


def test_downgrade_drops_child_tables_before_parent(warehouse):
    migration.upgrade(warehouse)
    for allowed_drops, remaining_tables in ((1, [USERS, SESSIONS]), (2, [USERS])):
        with stopping(allowed_drops, ["drop"]), pytest.raises(Stopped):
            migration.downgrade(warehouse)
        assert (
            list(filter(warehouse.exists, (USERS, SESSIONS, VISITS)))
            == remaining_tables
        )
    migration.downgrade(warehouse)
    assert not warehouse.exists(USERS)


def test_account_rejection_cascades_to_sessions_and_visits(spark, warehouse, tmp_path):
    valid_rows = {
        USERS: (1, "😀" * 255, "hash", ""),
        SESSIONS: ("s1", 1, None, None),
        VISITS: (1, 1, None),
    }
    invalid_rows = {
        USERS: (2, "x" * 256, "hash", ""),
        SESSIONS: ("s2", 2, at(), None),
        VISITS: (2, 2, at()),
    }
    extract_dir = write_extract(
        tmp_path / "extract",
        {table: [row, row, invalid_rows[table]] for table, row in valid_rows.items()},
    )
    migration.upgrade(warehouse)
    report = migration.load_accounts(warehouse, Extract(spark, extract_dir))

    assert_same_rows(report, [(table.name, 3, 1, 1, 1) for table in valid_rows])
    for table in valid_rows:
        violation = "user_login: too_long" if table == USERS else "user_id: no_parent"
        assert_same_rows(warehouse.read(table), [valid_rows[table]])
        assert_same_rows(
            warehouse.read(migration.refused_rows(table)),
            [(*invalid_rows[table], violation)],
        )


def test_interrupted_registration_processes_each_request_once(spark, shop):
    requests = [
        (1, at(hours=3), "dee", "late", "seller"),
        (2, at(hours=1), "dee", "refused", "admin"),
        (3, at(hours=2), "dee", "first", "customer"),
        (4, at(), "", "blank", "seller"),
        (5, at(), "ann", "taken", "customer"),
        (6, at(), "eve", None, "customer"),
        (7, at(), "eve", "hash", "Customer"),
        (8, at(), "eve", "h" * 256, "customer"),
    ]
    run_with_interruptions(
        lambda: registration.register_users(
            shop, create_df(spark, REGISTRATIONS, requests * 2)
        )
    )

    new_users = [
        (ADMIN_ID + 1, "", "blank", "seller"),
        (ADMIN_ID + 2, "dee", "first", "customer"),
    ]
    assert_same_rows(shop.read(USERS), USER_ROWS + new_users)
    assert_same_rows(
        shop.read(registration.REJECTED_REGISTRATIONS).select(
            "request_id", "status", "reason"
        ),
        [
            (1, 500, "login_taken"),
            (2, 400, "role_not_offered"),
            (5, 500, "login_taken"),
            (6, 422, "missing_field"),
            (7, 422, "unknown_role"),
            (8, 500, "too_long"),
        ],
    )


def test_interrupted_login_job_opens_each_session_once(spark, shop):
    attempts = [
        (1, at(hours=1), "ann", True),
        (2, at(hours=1), "ann", True),
        (3, at(), "ann", False),
    ]
    attempts_df = create_df(spark, LOGIN_ATTEMPTS, attempts * 2)
    run_with_interruptions(
        lambda: sessions.open_sessions(shop, attempts_df, shop.read(USERS), SECRET)
    )
    stored_sessions = collect_rows(shop.read(SESSIONS))
    assert len({token for token, *_ in stored_sessions}) == len(SESSION_ROWS) + 2
    assert [row[1:] for row in stored_sessions if row not in SESSION_ROWS] == [
        (CUSTOMER_ID, at(hours=1), None)
    ] * 2


def test_rejected_login_stays_rejected_when_replayed_after_registration(spark, shop):
    attempt_df = create_df(spark, LOGIN_ATTEMPTS, [(1, at(), "dee", True)])
    sessions.open_sessions(shop, attempt_df, shop.read(USERS), SECRET)
    replayed_df = sessions.open_sessions(
        shop,
        attempt_df,
        create_df(spark, USERS, [(9, "dee", "hash", "customer")]),
        SECRET,
    )
    assert_same_rows(replayed_df, [(1, 400, None, None, None)])
    assert_same_rows(shop.read(SESSIONS), SESSION_ROWS)


def test_interrupted_logout_job_preserves_sessions_and_records_each_request(
    spark, shop
):
    requests = [
        (1, at(hours=5), "logout", "customer"),
        (2, at(hours=4), "logout", "customer"),
        (3, at(days=-21), "logout", "ended"),
        (4, at(), "logout", "unknown"),
        (5, at(), "logout", ""),
        (6, at(), "check_session", "seller"),
    ]
    run_with_interruptions(
        lambda: sessions.close_sessions(
            shop, create_df(spark, SESSION_REQUESTS, requests * 2)
        )
    )
    assert_same_rows(
        shop.read(SESSIONS),
        [("customer", CUSTOMER_ID, at(), at(hours=5)), *SESSION_ROWS[1:]],
    )
    statuses_df = shop.read(sessions.LOGOUTS).select("request_id", "status")
    assert_same_rows(statuses_df, [(1, 200), (2, 200), (3, 200), (4, 200), (5, 400)])


def test_session_expires_once_after_exactly_one_day(shop):
    def expire_and_collect(as_of) -> list[tuple]:
        return collect_rows(
            sessions.expire_sessions(shop, as_of)
            .filter("expired")
            .select("session_token", "session_end")
        )

    assert expire_and_collect(at(days=1, microseconds=-1)) == []
    assert_same_rows(
        expire_and_collect(at(days=1)),
        [(token, at(days=1)) for token in ("customer", "seller", "orphan")],
    )
    files_before = sorted(shop.read(SESSIONS).inputFiles())
    assert expire_and_collect(at(days=2)) == []
    assert sorted(shop.read(SESSIONS).inputFiles()) == files_before


def test_logout_processed_before_login_still_ends_session(spark, shop):
    [token] = (
        spark.range(1, 2).select(hmac_uuid(spark, SECRET, "session", "id")).first()
    )
    sessions.close_sessions(
        shop, create_df(spark, SESSION_REQUESTS, [(1, at(hours=2), "logout", token)])
    )
    sessions.open_sessions(
        shop,
        create_df(spark, LOGIN_ATTEMPTS, [(1, at(), "ann", True)]),
        shop.read(USERS),
        SECRET,
    )
    assert_same_rows(
        shop.read(SESSIONS), [*SESSION_ROWS, (token, CUSTOMER_ID, at(), at(hours=2))]
    )


def test_interrupted_archiving_moves_old_rows_once_and_preserves_existing_archive(
    spark, shop
):
    visits = [
        (1, 1, at(days=-9)),
        (2, 1, at(days=1, microseconds=-1)),
        (3, 1, at(days=1)),
        (4, 1, None),
    ]
    shop.append(VISITS, create_df(spark, VISITS, visits))
    retention.archive_old_activity(shop, at(days=-1))
    run_with_interruptions(lambda: retention.archive_old_activity(shop, at(days=1)))
    assert_same_rows(shop.read(retention.ARCHIVED_VISITS), visits[:2])
    assert_same_rows(shop.read(VISITS), visits[2:])
    assert_same_rows(shop.read(retention.ARCHIVED_SESSIONS), SESSION_ROWS[1:2])
    assert_same_rows(shop.read(SESSIONS), SESSION_ROWS[:1] + SESSION_ROWS[2:])
