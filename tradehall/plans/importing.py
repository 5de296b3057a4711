"""Table import from an existing installation."""

from collections.abc import Sequence

from tradehall.operators.constraints import enforce_not_null
from tradehall.schemas import (
    SESSIONS,
    STORED_PRODUCTS,
    STORED_PURCHASES,
    STORED_USERS,
    VISITS,
)
from tradehall.session import run_concurrently
from tradehall.sources.extract import TableSource
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table

_TABLES = {
    table.name: table
    for table in (STORED_USERS, SESSIONS, VISITS, STORED_PRODUCTS, STORED_PURCHASES)
}

# Identical rows in these tables come from overlapping extracts and redeliveries, so they are safe to deduplicate.
_TABLES_WITH_DUPLICATES = (VISITS, STORED_PURCHASES)


def import_tables(
    warehouse: Warehouse, source: TableSource, names: Sequence[str] = tuple(_TABLES)
) -> None:
    """Overwrite the named tables with data from an extract.

    A null in a non-nullable column fails that table's import and leaves the table unchanged. Unique and
    foreign key constraints are not checked; ``load_accounts`` does that.
    """

    def import_table(table: Table) -> None:
        df = enforce_not_null(source.read(table), table)
        warehouse.replace(
            table, df.distinct() if table in _TABLES_WITH_DUPLICATES else df
        )

    run_concurrently(warehouse.spark, import_table, [_TABLES[name] for name in names])
