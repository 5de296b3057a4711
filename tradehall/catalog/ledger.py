"""Track which requests have been applied to the catalog, so that appends are idempotent.

A ledger is partitioned by week, so a batch reads only its own weeks. Entries persist regardless of later changes
to the product. A request is recorded as pending before the catalog write and as finished afterwards. The catalog
itself is searched, by ``origin``, only for requests that an interrupted job left pending.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from tradehall.catalog.maintenance import SHADOWED_PRODUCTS
from tradehall.schemas import BOOLEAN, STORED_PRODUCTS, request_log
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, required

APPLIED_DOCUMENTS = request_log(
    "applied_documents", required("finished", BOOLEAN), id_column="document_id"
)
APPLIED_SUBMISSIONS = request_log("applied_submissions", required("finished", BOOLEAN))


def filter_unapplied_requests(
    warehouse: Warehouse, ledger: Table, requests: DataFrame
) -> DataFrame:
    """Return the ``requests`` not yet applied to the catalog. Input rows must be distinct and have an ``origin``."""
    if not warehouse.exists(ledger):
        return requests
    key = list(ledger.key)
    entries = (
        warehouse.matching(ledger, requests)
        .groupBy(*key)
        .agg(bool_or("finished").alias("finished"))
    )
    applied = entries.filter("finished").select(*key)
    pending = entries.filter("NOT finished")
    if not pending.isEmpty():
        pending_requests = requests.select(*key, "origin").join(
            pending, key, "left_semi"
        )
        stored_origins, shadowed_origins = (
            warehouse.matching(
                replace(table, key=("origin",)), pending_requests
            ).select("origin")
            for table in (STORED_PRODUCTS, SHADOWED_PRODUCTS)
        )
        written_keys = pending_requests.join(
            stored_origins.union(shadowed_origins), "origin", "left_semi"
        ).select(*key)
        record(warehouse, ledger, written_keys)
        applied = applied.union(written_keys)
    return requests.join(applied, key, "left_anti")


def apply(warehouse: Warehouse, ledger: Table, products: DataFrame) -> None:
    """Append materialized ``products`` to the catalog. Each row must have its request's key and ``origin``."""
    record(warehouse, ledger, products, finished=False)
    warehouse.append(STORED_PRODUCTS, products)
    record(warehouse, ledger, products)


def record(
    warehouse: Warehouse, ledger: Table, requests: DataFrame, finished: bool = True
) -> None:
    warehouse.append(ledger, requests.withColumn("finished", lit(finished)))
