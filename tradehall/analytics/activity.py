"""User activity reports covering visits, sessions and subsequent purchases."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tradehall.accounts.authorization import session_expiry
from tradehall.functions import times
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import lowest, with_running_aggregates
from tradehall.purchases.archive import deduplicate_sales
from tradehall.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)

_BUCKET_DURATION = timedelta(seconds=10)


def user_sessions(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return every account with its sessions, including accounts that never logged in.

    Spark cannot split skewed partitions on the right side of a left outer join, so accounts without a session
    are found with an anti join and unioned in.
    """
    accounts = users.select("user_id", "user_login", "user_role")
    matched = lookup(
        sessions, accounts, "user_id", "inner", SkewHint(sessions, "session_token")
    )
    unmatched = accounts.join(
        sessions.select("user_id").distinct(), "user_id", "left_anti"
    )
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return combined.select(
        *accounts.columns, "session_token", "session_start", "session_end"
    )


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions per day, for capacity planning.

    The running count is computed within ten-second buckets and then across each day's buckets, so no single
    task has to sort a full day of logins.
    """
    deltas = (
        _compute_session_deltas(sessions)
        .groupBy("at")
        .agg(F.sum("change").alias("change"), count_if("login").alias("opened"))
    )
    bucket_window = Window.partitionBy("stretch").orderBy("at")
    buckets = (
        deltas.withColumn("stretch", times.floor("at", _BUCKET_DURATION))
        .withColumn("level", F.sum("change").over(bucket_window))
        .groupBy("stretch")
        .agg(F.sum("change").alias("change"), *_peak_aggregates())
    )
    day_window = Window.partitionBy("session_date").orderBy("stretch")
    return (
        buckets.withColumn("session_date", times.day("stretch"))
        .withColumn(
            "level", F.sum("change").over(day_window) - col("change") + col("level")
        )
        .groupBy("session_date")
        .agg(*_peak_aggregates())
        .withColumnsRenamed({"level": "peak_open", "at": "peak_at"})
    )


def _peak_aggregates() -> list[Column]:
    first_peak_time = min_by("at", struct(-col("level"), "at"))
    return [
        F.sum("opened").alias("opened"),
        F.max("level").alias("level"),
        first_peak_time.alias("at"),
    ]


def _compute_session_deltas(sessions: DataFrame) -> DataFrame:
    """Return a +1 or -1 ``change`` event for each change in the open session count, which resets to zero daily.

    A session lasts at most a day, so it crosses at most one midnight, where an extra +1 event carries it over.
    """
    start = col("session_start")
    end = session_expiry()
    midnight = times.floor(end, times.DAY)

    def make_delta(timestamp: Column, delta: int, is_login: bool = False) -> Column:
        return struct(
            timestamp.alias("at"),
            lit(delta).alias("change"),
            lit(is_login).alias("login"),
        )

    deltas = array(
        make_delta(start, 1, is_login=True),
        make_delta(when((start < midnight) & (midnight < end), midnight), 1),
        make_delta(when(midnight < end, end), -1),
    )
    return sessions.filter(end > start).select(inline(deltas)).filter(isnotnull("at"))


def purchase_session_attribution(
    purchases: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Attribute each purchase to the buyer's latest login as of the purchase, since purchase messages have no token."""
    logins = sessions.withColumnsRenamed(
        {"user_id": "customer_id", "session_start": "at"}
    ).filter(isnotnull("at"))
    sales = deduplicate_sales(
        purchases, "customer_id", "record_time"
    ).withColumnRenamed("record_time", "at")

    # Logins have a null sell_id, so they sort before purchases with the same timestamp.
    is_login = isnull("sell_id")
    latest_first = struct(
        -times.epoch_micros("at"), "session_token", "at", "session_end"
    )
    matched = with_running_aggregates(
        sales.unionByName(logins, allowMissingColumns=True),
        ["customer_id"],
        ["at", "sell_id", "session_token"],
        source=purchases.select("customer_id").union(sessions.select("user_id")),
        login=lowest(when(is_login, latest_first)),
    )
    login = col("login")
    is_logged_out = login.session_end.isNotNull() & (login.session_end <= col("at"))
    return matched.filter(~is_login).select(
        "sell_id",
        "customer_id",
        login.session_token.alias("session_token"),
        times.elapsed(login.at, "at", times.SECOND).alias("seconds_since_login"),
        when(login.isNotNull(), is_logged_out).alias("after_logout"),
    )


def _select_user_events(df: DataFrame, user_col: str, time_col: str) -> DataFrame:
    return df.filter(isnotnull(time_col)).select(
        col(user_col).alias("user_id"), col(time_col).alias("at")
    )


def daily_active_users(
    visits: DataFrame, sessions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute exact active user counts over trailing 1-, 7- and 30-day windows for each day.

    Each user is counted only through their latest active day, which applies until their next one. This turns
    distinct counts over sliding windows into sums over a table that grows only with the number of days.
    """
    events = (
        _select_user_events(visits, "user_id", "visit_time")
        .union(_select_user_events(sessions, "user_id", "session_start"))
        .union(_select_user_events(purchases, "customer_id", "record_time"))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(max(ACTIVITY_WINDOW_DAYS))
    )
    activity_counts = (
        events.select("user_id", times.day("at").alias("day"))
        .distinct()
        .select(
            "day",
            days_covered.alias("days"),
            lag("day").over(user_window).isNull().alias("first"),
        )
        .groupBy("day", "days", "first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    )

    def count_users(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        activity_counts.groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                count_users(col("age") < days).alias(f"active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            count_users(col("first") & (col("age") == 0)).alias("first_time"),
        )
        .filter(col("active_1d") > 0)
    )


def visit_login_purchase_funnel(
    visits: DataFrame, sessions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count users per day who visit, then log in, then purchase, all within 24 hours of their first visit that day."""
    entries = materialize(
        _select_user_events(visits, "user_id", "visit_time")
        .groupBy("user_id", times.day("at").alias("visit_date"))
        .agg(F.min("at").alias("entered"), F.min("at").alias("reached"))
    )
    logged_in = _advance_funnel(
        entries, _select_user_events(sessions, "user_id", "session_start")
    )
    purchased = _advance_funnel(
        logged_in, _select_user_events(purchases, "customer_id", "record_time")
    )

    funnel = entries.groupBy("visit_date").agg(count("*").alias("visitors"))
    for name, step in (("logged_in", logged_in), ("bought", purchased)):
        funnel = funnel.join(
            step.groupBy("visit_date").agg(count("reached").alias(name)),
            "visit_date",
            "left",
        )
    return funnel.fillna(0)


def _advance_funnel(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Return the funnel entries that have an event at or after their previous step and within 24 hours of entry.

    ``reached`` is set to the time of the earliest such event. An event can only match an entry from the same
    day or the previous day, which allows an equi-join.
    """
    join_keys = ["user_id", "visit_date"]
    candidate_dates = explode(array(times.day("at"), date_sub(times.day("at"), 1)))
    candidates = events.distinct().withColumn("visit_date", candidate_dates)
    return (
        lookup(
            candidates,
            entries,
            join_keys,
            "inner",
            SkewHint(events.withColumn("visit_date", candidate_dates), "at"),
        )
        .filter(col("at").between(col("reached"), col("entered") + lit(times.DAY)))
        .groupBy(*join_keys, "entered")
        .agg(F.min("at").alias("reached"))
    )
