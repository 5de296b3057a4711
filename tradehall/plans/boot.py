"""Warehouse initialization at startup."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradehall.accounts.migration import upgrade
from tradehall.accounts.registration import seed_users
from tradehall.catalog.loading import init_products
from tradehall.sources.warehouse import Warehouse


def boot(
    warehouse: Warehouse,
    product_rows: DataFrame | None = None,
    password_hashes: Mapping[str, str] | None = None,
) -> None:
    """Create missing account tables, seed missing default accounts, then reload the catalog.

    Each step is idempotent, so the next run completes an interrupted startup.
    """
    upgrade(warehouse)
    seed_users(warehouse, password_hashes)
    init_products(warehouse, product_rows)
