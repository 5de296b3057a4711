"""Generate a small marketplace dataset with ties, boundary values, skewed keys and other edge cases.

All data, including tokens, password hashes and malformed payloads, is synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import START
from tradehall import schemas
from tradehall.table import Table

CATEGORIES = [
    *["Toys"] * 5,
    *(
        "toys",
        " Toys",
        "TOYS ",
        "\tToys",
        "",
        " ",
        "007",
        "7",
        "null",
        "__HIVE_DEFAULT_PARTITION__",
    ),
    *(
        "a/b=c:50%",
        "..",
        "{x,y}*",
        "Décor",
        "DÉCOR",
        "line\nbreak",
        "￮",
        "😀",
        "long " * 80,
    ),
]
TEXTS = [
    "lamp",
    "Lamp ",
    " LAMP",
    "desk",
    "",
    'say "hi" \\ \t\r\n',
    "été 😀",
    "￮",
    "word " * 2_000,
]
PRICES = [
    49.99,
    49.9900016784668,
    1.005,
    -1.005,
    2.675,
    0.125,
    0.0,
    -3.0,
    12.0,
    12.0,
    240.0,
    241.0,
    0.001,
    1e9,
]
INVALID_PRICES = [math.nan, math.inf, -math.inf]
ROLES = [*["customer"] * 8, *["seller"] * 4, "admin", "Customer", "seller ", ""]
LOGINS = [
    "a",
    "A",
    " b",
    "b ",
    "",
    " ",
    "éva",
    "ÉVA",
    "éva",
    "ann\t",
    "😀" * 255,
    "x" * 256,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    "{",
    "ping",
    "{'price': 1}",
]

# Time offsets at and around the thresholds used by the jobs.
DAYS = [-40, -9, -8, -7, -1, 0, 0, 0, 1, 1, 2, 6, 7, 8, 22, 23, 29, 30, 45, 112, 113]
MINUTES = [0, 0, 0, 10, 30, 60, 120, 150, 360, 1_430]
MICROSECONDS = [0, 0, 0, 0, -1, 1, 999, 10_000_000, 10_000_001]


class _RandomDataGenerator(random.Random):
    def hot(self, values: list):
        """Sample a value with skew, so the first value accounts for over a third of all samples."""
        return values[0] if self.random() < 0.34 else self.choice(values)

    def time(self) -> datetime:
        return START + timedelta(
            days=self.hot([0, *DAYS]),
            minutes=self.choice(MINUTES),
            microseconds=self.choice(MICROSECONDS),
        )

    def rarely(self, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def log(self, num_rows: int, make_fields) -> list[tuple]:
        return self.with_copies(
            [(2**33 + 3 * i, self.time(), *make_fields()) for i in range(num_rows)]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + [self.hot(rows) for _ in range(len(rows) // 5)]
        self.shuffle(rows)
        return rows

    def payload(self, fields: dict, edge_cases: dict[str, list]) -> str | None:
        fields = {
            name: self.rarely(edge_cases.get(name, [None]), value)
            for name, value in fields.items()
        }
        fields.pop(self.rarely(list(fields), None), None)
        fields |= self.rarely(
            [{"extra": {"price": 1, "product_description": None}}], {}
        )
        text = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.rarely(
            [
                *MALFORMED_PAYLOADS,
                text[:-1],
                f"[{text}]",
                f"{text} x",
                f"{text},{text}",
            ],
            text,
        )


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    logins = [f"user{i}" for i in range(24)] + LOGINS
    user_ids = [2**32 + 7 * i for i in range(len(logins))]
    roles = ["customer", *(rng.choice(ROLES) for _ in logins[1:])]
    users = [
        (*account, "hash", role) for *account, role in zip(user_ids, logins, roles)
    ]
    account_ids = [*user_ids, -1, 5]
    tokens = [f"token-{i}" for i in range(150)] + [""]
    product_ids = [f"p{i}" for i in range(40)] + ["", "P1", "￮", "😀"]
    sell_ids = [f"sale-{i}" for i in range(700)]
    signup_logins = [f"new{i}" for i in range(25)] + ["😁" * 255, "y" * 256, *LOGINS]

    def sample_token() -> str | None:
        return rng.rarely([None, "", "unknown", "TOKEN-1"], rng.hot(tokens))

    def sample_price() -> float:
        return rng.rarely(INVALID_PRICES, rng.choice(PRICES))

    def make_listing() -> tuple:
        listed_price = rng.rarely([1e15, 1e39, 999_999_999_999.995], sample_price())
        return (
            rng.hot(TEXTS),
            rng.rarely([None], rng.choice(TEXTS)),
            rng.choice(CATEGORIES),
            listed_price,
        )

    def make_product_document() -> tuple:
        values = (
            rng.hot([*product_ids, "fresh1", "fresh2"]),
            *make_listing(),
            rng.hot(account_ids),
        )
        edge_cases = {
            "product_name": [None, 12, True, ["a", 1]],
            "price": [
                None,
                "12.5",
                "-1e2",
                "12,50",
                "",
                "NaN",
                "1d",
                7,
                True,
                {"amount": 5},
            ],
            "seller_id": [
                None,
                "12",
                12.9,
                "12.9",
                12.0,
                "",
                2**63 - 1,
                2**63,
                -(2**63),
                False,
            ],
        }
        return (
            rng.payload(
                dict(zip(schemas.INITIAL_PRODUCTS.columns, values)), edge_cases
            ),
        )

    def make_message() -> str | None:
        values = (
            rng.hot(account_ids),
            rng.hot(product_ids),
            rng.hot(sell_ids[:590:-1]),
            sample_price(),
            rng.hot(account_ids),
        )
        edge_cases = {
            "customer_id": [None, "12", 1.0, 2**63],
            "sell_id": [None, 5, ""],
            "price": ["1.5", 3, 1e300],
        }
        return rng.payload(
            dict(zip((field.name for field in schemas.MESSAGE_FIELDS), values)),
            edge_cases,
        )

    def sample_nullable_time() -> datetime | None:
        return rng.rarely([None], rng.time())

    sessions = [
        (
            token,
            rng.hot(account_ids) if i else user_ids[0],
            sample_nullable_time(),
            rng.choice([None, rng.time()]),
        )
        for i, token in enumerate(tokens)
    ]
    products = [
        (
            rng.hot(product_ids),
            *make_listing(),
            rng.hot(account_ids),
            rng.time(),
            rng.time(),
        )
        for _ in range(120)
    ]
    purchases = [
        (
            sell_id,
            rng.choice(account_ids),
            rng.hot([*product_ids, "gone"]),
            sample_price(),
            rng.hot(account_ids),
            rng.time(),
        )
        for sell_id in sell_ids[:600]
    ]
    positions = [
        (partition, offset)
        for partition in (0, 0, 1, 7)
        for offset in rng.sample(range(80), 50)
    ]
    requested_product_ids = [*product_ids, None, " P2 ", "P3", "fresh1", "gone"]
    endpoints = ["logout", "check_session", "get_user_role", "Logout"]
    return {
        schemas.USERS: users,
        schemas.SESSIONS: sessions,
        schemas.VISITS: rng.with_copies(
            [(i, rng.hot(account_ids), sample_nullable_time()) for i in range(500)]
        ),
        schemas.PRODUCTS: rng.with_copies(products),
        schemas.PURCHASES: rng.with_copies(purchases),
        schemas.PURCHASE_MESSAGES: rng.with_copies(
            [(*pos, rng.time(), make_message()) for pos in sorted(set(positions))]
        ),
        schemas.PURCHASE_REQUESTS: rng.log(
            600, lambda: (sample_token(), rng.hot(requested_product_ids))
        ),
        schemas.PRODUCT_SUBMISSIONS: rng.log(
            300,
            lambda: (sample_token(), *(rng.rarely([None], v) for v in make_listing())),
        ),
        schemas.PRODUCT_DOCUMENTS: rng.log(400, make_product_document),
        schemas.REGISTRATIONS: rng.log(
            150,
            lambda: (
                rng.rarely([None], rng.hot(signup_logins)),
                rng.rarely([None, "h" * 256, ""], "hash"),
                rng.rarely([None], rng.choice(ROLES)),
            ),
        ),
        schemas.LOGIN_ATTEMPTS: rng.log(
            500,
            lambda: (
                rng.hot([*logins, *signup_logins, None]),
                rng.rarely([None], rng.random() < 0.5),
            ),
        ),
        schemas.SESSION_REQUESTS: rng.log(
            300, lambda: (rng.hot(endpoints), sample_token())
        ),
    }
