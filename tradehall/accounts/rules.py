"""Roles, limits and constraints for the account tables."""

from datetime import timedelta

from tradehall.operators.constraints import TableConstraints
from tradehall.schemas import SESSIONS, USERS, VISITS

# Roles and their permissions. Stored roles are free text and must match these exactly.
ADMIN = "admin"
SELLER = "seller"
CUSTOMER = "customer"
ROLES = (ADMIN, SELLER, CUSTOMER)
SELF_SERVICE_ROLES = (SELLER, CUSTOMER)
LISTING_ROLES = (SELLER, ADMIN)
BUYING_ROLES = (CUSTOMER,)

COOKIE_LIFETIME = timedelta(seconds=86_400)

ACCOUNT_FIELDS = ("user_login", "user_password", "user_role")
MAX_FIELD_LENGTH = 255
ACCOUNT_FORM_RULES = TableConstraints(
    not_null=ACCOUNT_FIELDS, max_length=dict.fromkeys(ACCOUNT_FIELDS, MAX_FIELD_LENGTH)
)

# In dependency order: parent tables come before the tables that reference them.
CONSTRAINTS = {
    USERS: TableConstraints(
        not_null=USERS.columns,
        max_length=ACCOUNT_FORM_RULES.max_length,
        unique=["user_id", "user_login"],
    ),
    SESSIONS: TableConstraints(
        not_null=["session_token", "user_id"],
        unique=["session_token"],
        parents={"user_id": USERS},
    ),
    VISITS: TableConstraints(
        not_null=["visit_id", "user_id"],
        unique=["visit_id"],
        parents={"user_id": USERS},
    ),
}
