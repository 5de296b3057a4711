"""Tests for bot and session hijacking detection. The injected accounts and their tokens are synthetic."""

import random

from tests.support import assert_same_rows, at, create_df, select
from tradehall.analytics import security
from tradehall.analytics.queries import score_suspicious_accounts
from tradehall.schemas import LOGIN_ATTEMPTS, PURCHASE_REQUESTS, SESSIONS, USERS, VISITS


def test_every_account_is_ranked_with_its_signals(spark, data_dir):
    ranked = sorted(score_suspicious_accounts(spark, data_dir).collect())
    signals = [
        (row.user_id, *(row[name] for name in security.SIGNALS)) for row in ranked
    ]
    assert_same_rows(signals, select(data_dir, "SELECT * FROM account_signals"))
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row.score, row.user_id))


def test_crawler_brute_force_target_and_most_used_token_rank_in_top_ten(
    spark, large_sample_dir
):
    suspicious_accounts = select(
        large_sample_dir,
        """SELECT mode(user_id) FROM visits
        UNION SELECT mode(user_id) FROM login_attempts JOIN users USING (user_login) WHERE NOT verified
        UNION SELECT user_id FROM sessions WHERE session_token = (SELECT mode(session_token) FROM purchase_requests)""",
    )
    top_accounts = (
        score_suspicious_accounts(spark, large_sample_dir)
        .filter("place <= 10")
        .select("user_id")
        .collect()
    )
    assert len(suspicious_accounts) == 3 and set(suspicious_accounts) <= set(
        map(tuple, top_accounts)
    )


def test_single_extreme_signal_outranks_uniformly_high_activity(spark):
    rng = random.Random(0)
    # Per-account counts of successful logins, failed logins, visits and purchase requests.
    counts = {
        user_id: [rng.randint(1, 4) * (8 if user_id < 10 else 1) for _ in range(4)]
        for user_id in range(400)
    }
    counts |= {400: [2, 900, 2, 2], 401: [2, 2, 900, 2], 402: [2, 2, 2, 900]}

    def generate_events(event_type: int) -> list[tuple]:
        return list(
            enumerate(
                (
                    user_id
                    for user_id in counts
                    for _ in range(counts[user_id][event_type])
                ),
                start=event_type * 10**6,
            )
        )

    attempts = [
        (event_id, at(), str(user_id), event_type == 0)
        for event_type in (0, 1)
        for event_id, user_id in generate_events(event_type)
    ]
    ranked = security.score_suspicious_accounts(
        create_df(
            spark,
            USERS,
            [(user_id, str(user_id), "hash", "customer") for user_id in counts],
        ),
        create_df(
            spark, SESSIONS, [(str(user_id), user_id, at(), None) for user_id in counts]
        ),
        create_df(
            spark,
            VISITS,
            [(event_id, user_id, at()) for event_id, user_id in generate_events(2)],
        ),
        create_df(spark, LOGIN_ATTEMPTS, attempts),
        create_df(
            spark,
            PURCHASE_REQUESTS,
            [
                (event_id, at(), str(user_id), "lamp")
                for event_id, user_id in generate_events(3)
            ],
        ),
    )
    expected = [
        (400, "failures_per_login"),
        (401, "visits_per_login"),
        (402, "calls_per_session"),
    ]
    assert_same_rows(
        ranked.filter("place <= 3").select("user_id", "main_signal"), expected
    )
