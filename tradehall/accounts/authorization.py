"""Authorize requests by resolving session tokens to sessions and accounts.

A token stays valid for as long as its session is stored, even after the cookie has expired.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tradehall import status
from tradehall.accounts.rules import BUYING_ROLES, COOKIE_LIFETIME, LISTING_ROLES
from tradehall.operators.joins import SkewHint, lookup, prefilter_for_batch

CHECK_SESSION = "check_session"
GET_USER_ROLE = "get_user_role"
LOGOUT = "logout"


def has_token() -> Column:
    return isnotnull("session_token") & (col("session_token") != "")


def session_expiry() -> Column:
    """Return the time a session should become invalid: the earlier of logout and cookie expiry."""
    return least("session_end", col("session_start") + lit(COOKIE_LIFETIME))


def get_endpoint_requests(session_requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the deduplicated requests for a session endpoint."""
    requests = session_requests.filter(col("endpoint") == endpoint)
    return requests.select("request_id", "received_at", "session_token").distinct()


def with_caller(
    requests: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    skew: SkewHint | None = None,
) -> DataFrame:
    """Add the caller's session columns (null if no session matches) and ``user_role`` (null if no account matches).

    Sessions are joined to accounts first, so the much larger requests DataFrame is joined only once.
    """
    sessions = prefilter_for_batch(
        skew.source if skew else requests, sessions, "session_token"
    )
    roles = prefilter_for_batch(
        sessions, users.select("user_id", "user_role"), "user_id"
    )
    callers = lookup(
        sessions.filter(has_token()),
        roles,
        "user_id",
        skew=SkewHint(sessions, "session_token"),
    )
    return lookup(requests, callers, "session_token", skew=skew)


def auth_error_status(allowed_roles: Sequence[str] | None = None) -> Column:
    """Return the error status for a caller who is unknown or has none of ``allowed_roles``, otherwise null.

    Expects the columns added by ``with_caller``. The role check is skipped if ``allowed_roles`` is None.
    """
    error = when(isnull("user_id"), status.UNAUTHORIZED).when(
        isnull("user_role"), status.NOT_FOUND
    )
    return (
        error
        if allowed_roles is None
        else error.when(~col("user_role").isin(*allowed_roles), status.FORBIDDEN)
    )


def check_sessions(session_requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the status of each session check and the id of the user who owns the token."""
    requests = get_endpoint_requests(session_requests, CHECK_SESSION)
    owners = prefilter_for_batch(
        requests,
        sessions.filter(has_token()).select("session_token", "user_id"),
        "session_token",
    )
    status_code = when(isnull("user_id"), status.UNAUTHORIZED).otherwise(status.OK)
    checks = lookup(
        requests, owners, "session_token", skew=SkewHint(session_requests, "request_id")
    )
    return checks.select("request_id", status_code.alias("status"), "user_id")


def resolve_roles(
    session_requests: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the caller's role, or the failure reason, for each role lookup."""
    outcome = (
        when(~has_token(), "no_token")
        .when(isnull("user_id"), "no_session")
        .when(isnull("user_role"), "no_user")
        .otherwise("ok")
    )
    requests = get_endpoint_requests(session_requests, GET_USER_ROLE)
    return with_caller(
        requests, sessions, users, SkewHint(session_requests, "request_id")
    ).select(
        "request_id",
        coalesce(auth_error_status(), lit(status.OK)).alias("status"),
        outcome.alias("outcome"),
        "user_role",
    )


def gate_by_role(
    purchase_requests: DataFrame,
    product_submissions: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Count requests and distinct accounts by endpoint, role and authorization status.

    Accounts with a misspelled role, such as ``Customer``, show up here as forbidden.
    """

    def count_calls(requests: DataFrame, endpoint: str) -> DataFrame:
        per_token = requests.groupBy("session_token").agg(
            count_distinct("request_id").alias("calls")
        )
        return per_token.withColumn("endpoint", lit(endpoint))

    call_counts = count_calls(purchase_requests, "purchase").unionByName(
        count_calls(product_submissions, "add_product")
    )
    error_status = when(
        col("endpoint") == "purchase", auth_error_status(BUYING_ROLES)
    ).otherwise(auth_error_status(LISTING_ROLES))
    return (
        with_caller(call_counts, sessions, users)
        .groupBy(
            "endpoint",
            "user_role",
            coalesce(error_status, lit(status.OK)).alias("status"),
        )
        .agg(F.sum("calls").alias("calls"), count_distinct("user_id").alias("accounts"))
    )
