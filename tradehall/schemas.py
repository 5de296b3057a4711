"""Schemas for the marketplace's stored tables and request logs. All timestamps are in UTC.

Tables written by a single job, such as its rejected records, are declared next to that job.
"""

from pyspark.sql import types

from tradehall.table import Table, optional, required

BINARY = types.BinaryType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
DOUBLE = types.DoubleType()
INT = types.IntegerType()
LONG = types.LongType()
TEXT = types.StringType()
TIME = types.TimestampNTZType()

USERS = Table(
    "users",
    (
        required("user_id", LONG),
        required("user_login", TEXT),
        required("user_password", TEXT),
        required("user_role", TEXT),
    ),
    key=("user_id",),
)

SESSIONS = Table(
    "sessions",
    (
        required("session_token", TEXT),
        required("user_id", LONG),
        optional("session_start", TIME),
        optional("session_end", TIME),
    ),
    key=("session_token",),
    partition_by="session_start",
)

VISITS = Table(
    "visits",
    (
        required("visit_id", LONG),
        required("user_id", LONG),
        optional("visit_time", TIME),
    ),
    key=("visit_id",),
    partition_by="visit_time",
)

INITIAL_PRODUCTS = Table(
    "products",
    (
        required("product_id", TEXT),
        required("product_name", TEXT),
        optional("product_description", TEXT),
        required("category", TEXT),
        required("price", DOUBLE),
        required("seller_id", LONG),
    ),
)

PRODUCTS = INITIAL_PRODUCTS.plus(
    required("created_at", TIME), required("updated_at", TIME), partition_by="category"
)

PURCHASES = Table(
    "purchases",
    (
        required("sell_id", TEXT),
        required("customer_id", LONG),
        required("product_id", TEXT),
        required("price", DOUBLE),
        required("seller_id", LONG),
        required("record_time", TIME),
    ),
    key=("sell_id",),
    partition_by="record_time",
)

# Warehouse rows carry lineage columns identifying their source record. Data and lineage are stored in
# the same write, so a rerun knows exactly which inputs have already been applied.
STORED_USERS = USERS.plus(
    optional("registration_id", LONG), optional("registered_at", TIME)
)
STORED_PRODUCTS = PRODUCTS.plus(optional("origin", TEXT), key=("origin",))
STORED_PURCHASES = PURCHASES.plus(
    optional("topic_partition", LONG), optional("topic_offset", LONG)
)

# Message fields for the purchases topic, in serialization order.
MESSAGE_FIELDS = (
    required("customer_id", LONG),
    required("product_id", TEXT),
    required("sell_id", TEXT),
    required("price", DOUBLE),
    required("seller_id", LONG),
)

PURCHASE_MESSAGES = Table(
    "purchase_messages",
    (
        required("topic_partition", LONG),
        required("topic_offset", LONG),
        required("record_time", TIME),
        optional("payload", TEXT),
    ),
    key=("topic_partition", "topic_offset", "record_time"),
    partition_by="record_time",
)
# A second extract of the topic, starting where the first one ends.
LATER_PURCHASE_MESSAGES = PURCHASE_MESSAGES.plus(name="later_purchase_messages")


def request_log(
    name: str, *fields: types.StructField, id_column: str = "request_id"
) -> Table:
    """Define a table with one request per row. Rows with the same id are duplicates, so they share a weekly partition."""
    return Table(
        name,
        (required(id_column, LONG), required("received_at", TIME), *fields),
        key=(id_column, "received_at"),
        partition_by="received_at",
    )


PURCHASE_REQUESTS = request_log(
    "purchase_requests", optional("session_token", TEXT), optional("product_id", TEXT)
)

PRODUCT_SUBMISSIONS = request_log(
    "product_submissions",
    optional("session_token", TEXT),
    optional("product_name", TEXT),
    optional("product_description", TEXT),
    optional("category", TEXT),
    optional("price", DOUBLE),
)

PRODUCT_DOCUMENTS = request_log(
    "product_documents", optional("payload", TEXT), id_column="document_id"
)

REGISTRATIONS = request_log(
    "registrations",
    optional("user_login", TEXT),
    optional("user_password", TEXT),
    optional("user_role", TEXT),
)

LOGIN_ATTEMPTS = request_log(
    "login_attempts", optional("user_login", TEXT), optional("verified", BOOLEAN)
)

SESSION_REQUESTS = request_log(
    "session_requests", required("endpoint", TEXT), optional("session_token", TEXT)
)

STORED_TABLES = (USERS, SESSIONS, VISITS, PRODUCTS, PURCHASES)
LOGS = (
    PURCHASE_MESSAGES,
    LATER_PURCHASE_MESSAGES,
    PURCHASE_REQUESTS,
    PRODUCT_SUBMISSIONS,
    PRODUCT_DOCUMENTS,
    REGISTRATIONS,
    LOGIN_ATTEMPTS,
    SESSION_REQUESTS,
)
