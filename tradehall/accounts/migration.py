"""Schema migration and initial load for the account tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, zeroifnull

from tradehall.accounts.rules import CONSTRAINTS
from tradehall.operators.constraints import validate_rows
from tradehall.schemas import SESSIONS, TEXT, USERS, VISITS
from tradehall.session import run_concurrently
from tradehall.sources.extract import TableSource
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, optional, required


def upgrade(warehouse: Warehouse) -> None:
    """Create the users, sessions and visits tables. Existing tables keep their data."""
    for table in CONSTRAINTS:
        warehouse.create(table)


def downgrade(warehouse: Warehouse) -> None:
    """Drop the visits, sessions and users tables in that order, so no child table is left without its parent."""
    for table in reversed(CONSTRAINTS):
        warehouse.drop(table)


def refused_rows(table: Table) -> Table:
    """Return the definition of the quarantine table for rows rejected while loading ``table``."""
    fields = [optional(field.name, field.dataType) for field in table.fields]
    return Table(f"refused_{table.name}", (*fields, required("broken_rule", TEXT)))


def load_accounts(warehouse: Warehouse, source: TableSource) -> DataFrame:
    """Load the account tables from a database or its extracts, quarantining rows that violate constraints.

    Overwrites existing data. Returns a row count reconciliation report with one row per table.
    """
    warehouse.require(*CONSTRAINTS)
    load = partial(_migrate_table, warehouse, source)
    reports = [
        load(USERS),
        *run_concurrently(warehouse.spark, load, [SESSIONS, VISITS]),
    ]
    return reduce(DataFrame.unionByName, reports)


def _migrate_table(
    warehouse: Warehouse, source: TableSource, table: Table
) -> DataFrame:
    constraints = CONSTRAINTS[table]
    parents = {
        foreign_key: warehouse.read(parent)
        for foreign_key, parent in constraints.parents.items()
    }
    validated = validate_rows(source.read(table), constraints, parents)
    is_rejected = isnotnull("broken_rule")
    warehouse.replace(refused_rows(table), validated.filter(is_rejected))
    warehouse.replace(table, validated.filter(~is_rejected))

    loaded_count = warehouse.read(table).agg(count("*"))
    source_counts = validated.agg(
        zeroifnull(F.sum("copies")).alias("source_rows"),
        count("*").alias("distinct_rows"),
        count_if(is_rejected).alias("refused_rows"),
    )
    return source_counts.select(
        lit(table.name).alias("table_name"),
        "source_rows",
        (col("source_rows") - col("distinct_rows")).alias("repeated_rows"),
        "refused_rows",
        loaded_count.scalar().alias("loaded_rows"),
    )
