"""Create accounts from registration requests and seed the two default accounts at startup."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    collect_set,
    count,
    create_map,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tradehall import status
from tradehall.accounts.rules import (
    CUSTOMER,
    MAX_FIELD_LENGTH,
    ROLES,
    SELF_SERVICE_ROLES,
    SELLER,
)
from tradehall.operators.joins import prefilter_for_batch
from tradehall.operators.ordered import with_row_number
from tradehall.operators.ranking import first_per_key
from tradehall.schemas import INT, STORED_USERS, TEXT, USERS, request_log
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import optional, required

# The logins and roles of the accounts seeded in every installation.
DEFAULT_ACCOUNTS = {"a": CUSTOMER, "b": SELLER}

# Placeholder used when no password hash is configured. No password hashes to this value.
LOCKED_PASSWORD_HASH = "!"

LOGIN_TAKEN = "login_taken"
STATUS_BY_REASON = {
    "missing_field": status.UNPROCESSABLE,
    "unknown_role": status.UNPROCESSABLE,
    "role_not_offered": status.BAD_REQUEST,
    "too_long": status.SERVER_ERROR,
    LOGIN_TAKEN: status.SERVER_ERROR,
}

REJECTED_REGISTRATIONS = request_log(
    "refused_registrations",
    required("status", INT),
    required("reason", TEXT),
    optional("user_login", TEXT),
    optional("user_role", TEXT),
)


def _form_validation_error() -> Column:
    """Return a registration's validation error, or null if valid. Does not check against existing accounts."""
    max_length = greatest(char_length("user_login"), char_length("user_password"))
    return (
        when(
            isnull("user_login") | isnull("user_password") | isnull("user_role"),
            "missing_field",
        )
        .when(~col("user_role").isin(*ROLES), "unknown_role")
        .when(~col("user_role").isin(*SELF_SERVICE_ROLES), "role_not_offered")
        .when(max_length > MAX_FIELD_LENGTH, "too_long")
    )


def _next_id() -> Column:
    return zeroifnull(F.max("user_id")) + 1


def assign_ids(
    accounts: DataFrame, users: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ``user_id`` values, ordered by ``order_by``, starting after the maximum in ``users``."""
    return with_row_number(
        accounts, [], order_by, "user_id", first=users.agg(_next_id()).first()[0]
    )


def register_users(warehouse: Warehouse, registrations: DataFrame) -> None:
    """Create an account for the earliest valid request per available login, and record why the others were rejected.

    Each account stores the id of the request that created it, so reprocessing a request is idempotent.
    """
    warehouse.require(STORED_USERS)
    requests = materialize(
        registrations.distinct().withColumn("reason", _form_validation_error())
    )

    users = warehouse.read(STORED_USERS)
    arrival_order = ["received_at", "request_id"]
    earliest_requests = first_per_key(
        requests.filter(isnull("reason")), ["user_login"], arrival_order
    )
    existing_logins = prefilter_for_batch(
        requests, users.select("user_login", "registration_id"), "user_login"
    )
    new_accounts = assign_ids(
        earliest_requests.join(existing_logins, "user_login", "left_anti"),
        users,
        arrival_order,
    )
    warehouse.append(
        STORED_USERS,
        new_accounts.withColumnsRenamed(
            {"request_id": "registration_id", "received_at": "registered_at"}
        ),
    )

    accepted_ids = new_accounts.select("request_id").union(
        existing_logins.select("registration_id").dropna()
    )
    rejected = requests.join(accepted_ids, "request_id", "left_anti").fillna(
        {"reason": LOGIN_TAKEN}
    )
    status_map = create_map(
        *(lit(value) for entry in STATUS_BY_REASON.items() for value in entry)
    )
    warehouse.append_new(
        REJECTED_REGISTRATIONS, rejected.withColumn("status", status_map[col("reason")])
    )


def read_registered_accounts(warehouse: Warehouse) -> DataFrame:
    """Read the accounts created through registration, each with its ``request_id``."""
    accounts = warehouse.read(STORED_USERS).filter(isnotnull("registration_id"))
    return accounts.select(
        col("registration_id").alias("request_id"), "user_id", "user_login", "user_role"
    )


def registration_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every processed registration with its status and, if accepted, the new user id."""
    accepted = read_registered_accounts(warehouse).withColumn("status", lit(status.OK))
    outcomes = accepted.unionByName(
        warehouse.read(REJECTED_REGISTRATIONS), allowMissingColumns=True
    )
    return outcomes.select("request_id", "status", "user_id", "user_login", "user_role")


def contested_logins(warehouse: Warehouse) -> DataFrame:
    """Return each registered account with the number of valid requests for its login."""
    conflicts = warehouse.read(REJECTED_REGISTRATIONS).filter(
        col("reason") == LOGIN_TAKEN
    )
    conflict_counts = conflicts.groupBy("user_login").agg(count("*").alias("rivals"))
    eligible_count = zeroifnull("rivals") + 1
    return (
        read_registered_accounts(warehouse)
        .join(conflict_counts, "user_login", "left")
        .select(
            "user_login",
            eligible_count.alias("eligible_requests"),
            "request_id",
            "user_role",
            "user_id",
        )
    )


def seed_users(
    warehouse: Warehouse, password_hashes: Mapping[str, str] | None = None
) -> None:
    """Insert each default account whose login is available. Accounts without a configured hash cannot log in."""
    warehouse.require(STORED_USERS)
    login = col("user_login")
    default_logins_agg = collect_set(when(login.isin(*DEFAULT_ACCOUNTS), login))
    next_id, existing_logins = (
        warehouse.read(USERS).agg(_next_id(), default_logins_agg).first()
    )
    missing_logins = [name for name in DEFAULT_ACCOUNTS if name not in existing_logins]
    accounts = [
        (
            user_id,
            name,
            (password_hashes or {}).get(name, LOCKED_PASSWORD_HASH),
            DEFAULT_ACCOUNTS[name],
        )
        for user_id, name in enumerate(missing_logins, start=next_id)
    ]
    if accounts:
        warehouse.append(STORED_USERS, USERS.of(warehouse.spark, accounts))
