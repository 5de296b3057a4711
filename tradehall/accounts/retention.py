"""Move old sessions and visits to archive tables. Archiving a session invalidates its token."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tradehall.accounts.authorization import session_expiry
from tradehall.functions import times
from tradehall.schemas import SESSIONS, VISITS
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table

ARCHIVED_SESSIONS = replace(SESSIONS, name="archived_sessions")
ARCHIVED_VISITS = replace(
    VISITS, name="archived_visits", key=("visit_id", "visit_time")
)


def archive_old_activity(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive visits that occurred before ``cutoff`` and sessions that ended or expired before it.

    Rows are archived before they are deleted, so an interrupted run loses no data. Only the weekly partitions
    that contain old rows are rewritten.
    """
    warehouse.require(SESSIONS, VISITS)
    _archive_rows(
        warehouse, SESSIONS, ARCHIVED_SESSIONS, session_expiry() < times.literal(cutoff)
    )
    _archive_rows(
        warehouse, VISITS, ARCHIVED_VISITS, col("visit_time") < times.literal(cutoff)
    )


def _archive_rows(
    warehouse: Warehouse, live: Table, archive: Table, is_old: Column
) -> None:
    partitions = live.partitions_of(warehouse.read(live).filter(is_old))
    df = warehouse.read(live, partitions)
    warehouse.append_new(archive, df.filter(is_old))
    warehouse.replace_partitions(
        live, partitions, df.filter(~coalesce(is_old, lit(False)))
    )
