"""A small, handwritten marketplace test dataset. All tokens, password hashes and payloads are synthetic."""

import json

from tests.support import at

CUSTOMER_ID, SELLER_ID, ADMIN_ID = 1, 2, 2**32
SECRET = "made-up secret"

USER_ROWS = [
    (CUSTOMER_ID, "ann", "hash-1", "customer"),
    (SELLER_ID, "bo", "hash-2", "seller"),
    (ADMIN_ID, "cy", "hash-3", "admin"),
]

SESSION_ROWS = [
    ("customer", CUSTOMER_ID, at(), None),
    ("ended", CUSTOMER_ID, at(days=-20), at(days=-20, hours=1)),
    ("seller", SELLER_ID, at(), None),
    ("admin", ADMIN_ID, None, None),
    ("orphan", 404, at(), None),
]

LAMP = ("lamp", "Lamp", None, "Lighting", 20.0, SELLER_ID, at(days=-30), at(days=-30))
HIGHER_PRICED_LAMP = (
    "lamp",
    "Lamp",
    "again",
    "lighting ",
    25.0,
    SELLER_ID,
    at(days=-5),
    at(days=-5),
)
DESK = ("desk", "Desk", "oak", "", 99.5, SELLER_ID, at(days=-30), at(days=-30))
PRODUCT_ROWS = [HIGHER_PRICED_LAMP, LAMP, DESK]


def document(product_id: str, **overrides: object) -> str:
    defaults = {
        "product_name": "Chair",
        "category": "Seats",
        "price": 49.99,
        "seller_id": SELLER_ID,
    }
    return json.dumps({"product_id": product_id, **defaults, **overrides})


def message(sell_id: str, **overrides: object) -> str:
    defaults = {
        "customer_id": CUSTOMER_ID,
        "product_id": "lamp",
        "price": 20.0,
        "seller_id": SELLER_ID,
    }
    return json.dumps({"sell_id": sell_id, **defaults, **overrides})
