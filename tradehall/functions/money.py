"""Price expressions. Prices are stored as doubles and not validated on ingestion, so they may be NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull
from pyspark.sql.types import DecimalType

from tradehall.functions import ColumnOrName, column

CENTS = DecimalType(18, 2)
CENTS_LIMIT = 1e15


def is_finite(price: ColumnOrName) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(price) < math.inf


def is_positive(price: ColumnOrName) -> Column:
    """Return true for a finite price above zero."""
    return (column(price) > 0) & is_finite(price)


def to_float32(price: ColumnOrName) -> Column:
    """Round to the nearest 32-bit float, the precision used for prices appended to the catalog."""
    return column(price).cast("float").cast("double")


def round_to_cents(price: ColumnOrName) -> Column:
    """Round the price's decimal representation to cents, half away from zero; null if non-finite or out of range."""
    return when(F.abs(price) < CENTS_LIMIT, column(price).cast(CENTS))


def finite_sum(price: ColumnOrName) -> Column:
    """Sum the finite prices in a group, returning 0 if there are none."""
    return zeroifnull(F.sum(when(is_finite(price), column(price))))
