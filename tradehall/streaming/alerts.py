"""Alerts for purchase requests that use a session token after logout.

A stream-stream join would send all rows for a token to one task and pair every request with every logout.
Instead, both streams are logged in weekly partitions, and each batch rematches only its own tokens with an as-of join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tradehall.accounts.authorization import LOGOUT, has_token
from tradehall.operators.joins import SkewHint, lookup
from tradehall.operators.ordered import with_previous_row
from tradehall.schemas import BOOLEAN, LONG, PURCHASE_REQUESTS, TEXT, TIME
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.streaming.runner import StreamRunner
from tradehall.table import Table, optional, required

WATCH_PERIOD = timedelta(hours=24)

TOKEN_USES = PURCHASE_REQUESTS.plus(
    required("is_logout", BOOLEAN),
    name="token_uses",
    key=(*PURCHASE_REQUESTS.key, "is_logout"),
)

LOGOUT_ALERTS = Table(
    "requests_after_logout",
    (
        required("request_id", LONG),
        required("session_token", TEXT),
        optional("product_id", TEXT),
        required("received_at", TIME),
        required("logged_out_at", TIME),
    ),
    key=PURCHASE_REQUESTS.key,
    partition_by="received_at",
)


def requests_after_logout(
    token_uses: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Return purchase requests within ``WATCH_PERIOD`` after their token's logout. ``token_uses`` must be distinct."""
    is_logout = col("is_logout")
    # On a timestamp tie, the request sorts first, so it is not matched to that logout.
    order_by = ["received_at", "is_logout", "request_id"]
    matched = with_previous_row(
        token_uses, ["session_token"], order_by, among=is_logout, source=source
    )
    alerts = matched.withColumn("logged_out_at", col("previous.received_at"))
    in_period = col("received_at") <= col("logged_out_at") + lit(WATCH_PERIOD)
    return alerts.filter(~is_logout & in_period).select(*LOGOUT_ALERTS.columns)


def add_token_uses(warehouse: Warehouse, batch: DataFrame) -> None:
    """Log a batch of requests and logouts, then upsert alerts that are new or now match a later logout."""
    warehouse.append_new(TOKEN_USES, batch.distinct())

    # Read one watch period in each direction: logouts affect later requests, and requests match earlier logouts.
    time_bounds = array(
        col("received_at") - lit(WATCH_PERIOD), col("received_at") + lit(WATCH_PERIOD)
    )
    weeks = TOKEN_USES.partitions_of(
        batch.select(explode(time_bounds).alias("received_at"))
    )
    candidates = warehouse.read(TOKEN_USES, weeks)
    logged_out_tokens = (
        candidates.filter(col("is_logout")).select("session_token").distinct()
    )
    affected_tokens = materialize(
        logged_out_tokens.join(
            batch.select("session_token").distinct(), "session_token"
        )
    )
    token_uses = lookup(
        candidates,
        affected_tokens,
        "session_token",
        "left_semi",
        SkewHint(candidates, "request_id"),
    )

    alerts = requests_after_logout(token_uses, source=candidates)
    changed_alerts = alerts.join(
        warehouse.read(LOGOUT_ALERTS, weeks),
        ["request_id", "logged_out_at"],
        "left_anti",
    )
    warehouse.upsert(LOGOUT_ALERTS, materialize(changed_alerts))


def stream_requests_after_logout(
    runner: StreamRunner,
    warehouse: Warehouse,
    purchase_requests: DataFrame,
    session_requests: DataFrame,
) -> StreamingQuery:
    """Alert on purchase requests made within 24 hours after their token's logout, regardless of arrival order."""
    warehouse.create(LOGOUT_ALERTS)
    logouts = session_requests.filter(col("endpoint") == LOGOUT).withColumn(
        "is_logout", lit(True)
    )
    requests = purchase_requests.withColumn("is_logout", lit(False))
    token_uses = (
        TOKEN_USES.conform(requests)
        .union(TOKEN_USES.conform(logouts))
        .filter(has_token())
    )
    return runner.start(token_uses, lambda batch, _: add_token_uses(warehouse, batch))
