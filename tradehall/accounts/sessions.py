"""Session lifecycle: login, logout and expiry."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tradehall import status
from tradehall.accounts.authorization import LOGOUT, get_endpoint_requests, has_token
from tradehall.accounts.registration import register_users
from tradehall.accounts.retention import ARCHIVED_SESSIONS
from tradehall.accounts.rules import COOKIE_LIFETIME
from tradehall.functions import ids, times
from tradehall.operators.joins import SkewHint, lookup, prefilter_for_batch
from tradehall.schemas import INT, SESSIONS, STORED_USERS, TEXT, request_log
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import optional, required

REJECTED_LOGINS = request_log("refused_logins", required("status", INT))
LOGOUTS = request_log(
    "logouts", optional("session_token", TEXT), required("status", INT)
)


def resolve_logins(
    login_attempts: DataFrame, users: DataFrame, is_eligible: Column | None = None
) -> DataFrame:
    """Return each login attempt with its ``status`` and, if successful, its account and session start time.

    An unknown login and a wrong password return the same status to prevent user enumeration. Accounts that
    fail the ``is_eligible`` condition return that status too.
    """
    accounts = prefilter_for_batch(
        login_attempts, users.drop("user_password"), "user_login"
    )
    succeeded = (
        col("verified")
        & isnotnull("user_id")
        & (lit(True) if is_eligible is None else is_eligible)
    )
    status_code = (
        when(isnull("user_login") | isnull("verified"), status.UNPROCESSABLE)
        .when(succeeded, status.OK)
        .otherwise(status.BAD_REQUEST)
    )
    success_cols = {
        "session_start": col("received_at"),
        **{name: col(name) for name in accounts.columns},
    }
    return lookup(
        login_attempts.distinct(),
        accounts,
        "user_login",
        skew=SkewHint(login_attempts, "request_id"),
    ).select(
        "request_id",
        "received_at",
        status_code.alias("status"),
        *(when(succeeded, value).alias(name) for name, value in success_cols.items()),
    )


def _write_login_results(
    warehouse: Warehouse, logins: DataFrame, token_secret: str
) -> DataFrame:
    """Write new sessions and rejected logins, and return the final result of each attempt.

    A previously rejected attempt stays rejected. Otherwise, replaying it could grant access to an account
    that someone else has since registered under that login.
    """
    succeeded = col("status") == status.OK
    token = ids.hmac_uuid(warehouse.spark, token_secret, "session", "request_id")
    logins = materialize(logins.withColumn("session_token", when(succeeded, token)))
    candidates = logins.filter(succeeded)
    rejected = logins.filter(~succeeded)
    previously_rejected = warehouse.matching(REJECTED_LOGINS, candidates)
    accepted = candidates.join(
        previously_rejected, list(REJECTED_LOGINS.key), "left_anti"
    )
    warehouse.append_new(REJECTED_LOGINS, rejected)

    # A session starts when its login was received, so only those weekly partitions can contain duplicates.
    new_sessions = accepted
    for table in (SESSIONS, ARCHIVED_SESSIONS):
        new_sessions = warehouse.absent(
            replace(table, key=("session_token", "session_start")), new_sessions
        )
    # Events can arrive out of order, so a logout may have been processed before its login.
    if warehouse.exists(LOGOUTS):
        logouts = _get_latest_logouts(
            prefilter_for_batch(candidates, warehouse.read(LOGOUTS), "session_token")
        )
        new_sessions = new_sessions.join(
            logouts.withColumnRenamed("logout", "session_end"), "session_token", "left"
        )
    warehouse.append(SESSIONS, new_sessions)
    return accepted.unionByName(rejected).unionByName(
        previously_rejected, allowMissingColumns=True
    )


def _get_latest_logouts(logouts: DataFrame) -> DataFrame:
    return (
        logouts.filter(has_token())
        .groupBy("session_token")
        .agg(F.max("received_at").alias("logout"))
    )


def open_sessions(
    warehouse: Warehouse, login_attempts: DataFrame, users: DataFrame, token_secret: str
) -> DataFrame:
    """Create one session per successful login attempt and return the result of each attempt.

    Each token is an HMAC of the request id, so reruns are idempotent only with the same ``token_secret``.
    """
    warehouse.require(SESSIONS)
    results = resolve_logins(login_attempts, users.select("user_id", "user_login"))
    logins = _write_login_results(warehouse, results, token_secret)
    return logins.select(
        "request_id", "status", "session_token", "user_id", "session_start"
    )


def replay_registrations_and_logins(
    warehouse: Warehouse,
    registrations: DataFrame,
    login_attempts: DataFrame,
    token_secret: str,
) -> DataFrame:
    """Process both backlogs together, so that a new account can log in from its registration time onward."""
    warehouse.require(STORED_USERS, SESSIONS)
    register_users(warehouse, registrations)
    account_existed = isnull("registered_at") | (
        col("registered_at") <= col("received_at")
    )
    results = resolve_logins(
        login_attempts, warehouse.read(STORED_USERS), account_existed
    )
    logins = _write_login_results(warehouse, results, token_secret)
    is_new_account = when(col("status") == status.OK, isnotnull("registration_id"))
    return logins.select(
        "request_id",
        "status",
        "user_id",
        "user_role",
        is_new_account.alias("new_account"),
    )


def close_sessions(warehouse: Warehouse, session_requests: DataFrame) -> None:
    """Apply logout requests to the stored sessions and record each request's status.

    ``session_end`` only increases, so duplicate and out-of-order requests do not affect the result. A request
    without a token is rejected; one with an unknown token succeeds without updating any session.
    """
    warehouse.require(SESSIONS)
    logouts = get_endpoint_requests(session_requests, LOGOUT)
    sessions = prefilter_for_batch(logouts, warehouse.read(SESSIONS), "session_token")
    needs_update = isnull("session_end") | (col("logout") > col("session_end"))
    updates = sessions.join(_get_latest_logouts(logouts), "session_token").filter(
        needs_update
    )
    warehouse.upsert(
        SESSIONS,
        materialize(
            updates.drop("session_end").withColumnRenamed("logout", "session_end")
        ),
    )

    status_code = when(has_token(), status.OK).otherwise(status.BAD_REQUEST)
    warehouse.append_new(LOGOUTS, logouts.withColumn("status", status_code))


def logged_out_sessions(warehouse: Warehouse) -> DataFrame:
    """Return logged-out sessions with their current end time and logout request count."""
    logouts = warehouse.read(LOGOUTS).filter(col("status") == status.OK)
    logout_counts = logouts.groupBy("session_token").agg(count("*").alias("logouts"))
    sessions = warehouse.read(SESSIONS).join(logout_counts, "session_token")
    return sessions.select("session_token", "user_id", "session_end", "logouts")


def expire_sessions(warehouse: Warehouse, present: datetime | None = None) -> DataFrame:
    """Close open sessions whose cookie has expired, setting ``session_end`` to the expiry time.

    Returns all sessions, with those closed by this run flagged as ``expired``.
    """
    warehouse.require(SESSIONS)
    expiry = col("session_start") + lit(COOKIE_LIFETIME)
    is_expired = isnull("session_end") & (
        expiry <= times.literal(present or datetime.now(UTC))
    )
    expired_sessions = materialize(
        warehouse.read(SESSIONS)
        .filter(is_expired)
        .select("session_token", "session_start")
    )

    partitions = SESSIONS.partitions_of(expired_sessions)
    end_time = when(is_expired, expiry).otherwise(col("session_end"))
    warehouse.replace_partitions(
        SESSIONS,
        partitions,
        warehouse.read(SESSIONS, partitions).withColumn("session_end", end_time),
    )

    expired_flags = expired_sessions.select("session_token", lit(True).alias("expired"))
    return (
        warehouse.read(SESSIONS)
        .join(expired_flags, "session_token", "left")
        .fillna({"expired": False})
    )
