"""Detection of impersonation, brute-force attacks, bots and session hijacking."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    percentile,
    struct,
    when,
)

from tradehall.accounts.authorization import has_token, session_expiry
from tradehall.functions import text, times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import total, with_row_number, with_running_aggregates
from tradehall.sources.scratch import materialize

SIGNALS = (
    "logins",
    "failed_logins",
    "sessions",
    "visits",
    "hours_on_site",
    "purchase_calls",
    "stale_calls",
)

# Counts that correlate for normal users, but not for crawlers, brute-force attacks or shared cookies.
RATIOS = {
    "visits_per_login": ("visits", "logins"),
    "failures_per_login": ("failed_logins", "logins"),
    "calls_per_session": ("purchase_calls", "sessions"),
}

# Lower bound on the z-score denominator, in natural log units, for signals that are nearly constant across accounts.
MIN_SPREAD = 0.5
_Z_OF_99_PERCENT = 2.326


def lookalike_logins(users: DataFrame) -> DataFrame:
    """Find accounts whose logins differ only in case or surrounding spaces, which the unique constraint allows."""
    accounts = users.select(
        "user_id", "user_login", text.folded("user_login").alias("folded_login")
    )
    collisions = (
        accounts.groupBy("folded_login")
        .agg(F.min("user_id").alias("first_user_id"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    colliding_accounts = lookup(
        accounts, collisions, "folded_login", "inner", SkewHint(accounts, "user_id")
    )
    return colliding_accounts.select(*accounts.columns, "first_user_id", "accounts")


def failed_login_bursts(
    login_attempts: DataFrame,
    users: DataFrame,
    span: timedelta = timedelta(minutes=10),
    alarm_at: int = 5,
) -> DataFrame:
    """Find logins targeted by brute-force attacks, and count the successful attempts during those attacks.

    An attempt's pressure is its login's failure count in the sliding window of length ``span`` ending at it.
    A running total adds each failure when it occurs and subtracts it when it expires, which avoids a self-join.
    """
    attempts = login_attempts.dropna(subset=["user_login", "verified"]).distinct()
    is_success = col("verified") & isnotnull("known")
    known_logins = users.select("user_login", lit(True).alias("known"))
    enriched_attempts = lookup(
        attempts,
        known_logins,
        "user_login",
        skew=SkewHint(login_attempts, "request_id"),
    )

    received_at = col("received_at")
    attempt_event = struct(
        received_at.alias("at"),
        when(is_success, "success").otherwise("failure").alias("event"),
    )
    expiry_event = struct(
        (received_at + lit(span + times.MICROSECOND)).alias("at"),
        lit("lapse").alias("event"),
    )
    event_array = when(is_success, array(attempt_event)).otherwise(
        array(attempt_event, expiry_event)
    )
    events = enriched_attempts.select("user_login", inline(event_array))
    event_counts = events.groupBy("user_login", "at").agg(
        *(
            count_if(col("event") == event).alias(event)
            for event in ("success", "failure", "lapse")
        )
    )

    failure_delta = col("failure") - col("lapse")
    failures_in_window = when(
        col("success") + col("failure") > 0, col("before") + failure_delta
    )
    is_burst = failures_in_window >= alarm_at
    return (
        with_running_aggregates(
            event_counts,
            ["user_login"],
            ["at"],
            login_attempts,
            before=total(failure_delta),
        )
        .groupBy("user_login")
        .agg(
            F.sum("failure").alias("failures"),
            F.max(failures_in_window).alias("peak_pressure"),
            F.min(when(is_burst, col("at"))).alias("first_alarm"),
            F.sum(when(is_burst, col("success"))).alias("suspect_successes"),
        )
        .filter(isnotnull("first_alarm"))
    )


def account_signals(
    users: DataFrame,
    sessions: DataFrame,
    visits: DataFrame,
    login_attempts: DataFrame,
    purchase_requests: DataFrame,
) -> DataFrame:
    """Compute the ``SIGNALS`` counts for each account. Stale calls use an ended or expired session."""
    attempts_by_login = login_attempts.distinct().groupBy("user_login")
    login_counts = attempts_by_login.agg(
        count_if("verified").alias("logins"),
        count_if(~col("verified")).alias("failed_logins"),
    )
    hourly_visits = (
        visits.distinct()
        .groupBy("user_id", times.floor("visit_time", times.HOUR).alias("hour"))
        .count()
    )
    calls = (
        purchase_requests.filter(has_token())
        .select("request_id", "received_at", "session_token")
        .distinct()
    )
    is_stale = col("received_at") >= session_expiry()
    user_aggregates = [
        sessions.groupBy("user_id").agg(count("*").alias("sessions")),
        hourly_visits.groupBy("user_id").agg(
            F.sum("count").alias("visits"), count("hour").alias("hours_on_site")
        ),
        lookup(
            calls,
            sessions,
            "session_token",
            "inner",
            SkewHint(purchase_requests, "request_id"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("purchase_calls"), count_if(is_stale).alias("stale_calls")
        ),
    ]
    accounts = users.select("user_id", "user_login", "user_role")
    account_counts = reduce(
        lambda acc, df: acc.join(df, "user_id", "left"),
        user_aggregates,
        accounts.join(login_counts, "user_login", "left"),
    )
    return account_counts.select(*accounts.columns, *SIGNALS).fillna(0)


def score_suspicious_accounts(
    users: DataFrame,
    sessions: DataFrame,
    visits: DataFrame,
    login_attempts: DataFrame,
    purchase_requests: DataFrame,
) -> DataFrame:
    """Rank all accounts by anomaly score to detect bots and session hijacking.

    Each count and each of ``RATIOS`` is log-transformed and converted to a robust z-score. ``score`` is the maximum
    and ``main_signal`` names its signal, so one extreme signal outweighs moderately high activity across all of them.
    """
    accounts = materialize(
        account_signals(users, sessions, visits, login_attempts, purchase_requests)
    )
    features = {name: col(name) for name in SIGNALS}
    features |= {
        name: col(numerator) / (col(denominator) + 1)
        for name, (numerator, denominator) in RATIOS.items()
    }
    # Rounded logarithms have at most a few thousand distinct values, which bounds memory use for exact percentiles.
    log_features = {name: F.round(log1p(value), 2) for name, value in features.items()}
    percentiles = accounts.agg(
        *(
            percentile(log_value, [0.5, 0.99]).alias(name)
            for name, log_value in log_features.items()
        )
    ).first()

    signal_scores = []
    for name, log_value in log_features.items():
        median, p99 = percentiles[name] or (0.0, 0.0)
        z_score = (log_value - median) / max(
            (p99 - median) / _Z_OF_99_PERCENT, MIN_SPREAD
        )
        signal_scores.append(
            struct(z_score.alias("score"), lit(name).alias("main_signal"))
        )
    scored = accounts.withColumn("top", greatest(*signal_scores)).select(
        "*", "top.*", (-col("top.score")).alias("calm")
    )
    ranked = with_row_number(scored, [], ["calm", "user_id"], "place")
    return ranked.select(
        "place", "user_id", "user_login", "user_role", "score", "main_signal", *SIGNALS
    )
