"""Tests for PII pseudonymization. All keys and personal data are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_corpus_df,
    make_document_rows,
    read_rows,
)
from tests.support import assert_same_rows, collect_rows
from tradehall.llm import pseudonyms, queries
from tradehall.llm.corpus import DOCUMENTS
from tradehall.llm.feistel import Permutation
from tradehall.llm.personal_formats import PII_FORMATS

KEY = b"a made-up test key"
OTHER_KEY = b"another made-up test key"

VALUES = {
    "email": ["Jo.Doe+7@mail.example.com"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (202) 555-0143",
        "202.555.0143",
        "+12025550143",
        "+44 20 7946 0958",
        "+1 (017) 555-0143",
    ],
    "ipv4": ["192.0.2.17"],
    "date": [
        "1990-12-25",
        "25.12.1990",
        "12/25/1990",
        "25/12/1990",
        "2/29/2000",
        "1.3.2024",
    ],
}
INVALID_PII_TEXT = (
    "4111111111111112, GB83 WEST 1234 5698 7654 32, 000-45-6789, 666-45-6789, (102) 555-0143, 192.0.2.256, "
    "192.0.02.1, 1.2.3.4.5, 2023-02-29, 1850-01-01, x4111111111111111, version 4.0, a@b"
)


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(card_number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in card_number[-2::-2])
    return sum(map(int, card_number[::-2] + doubled)) % 10 == 0


def pseudonymize(kind: str, value: str, key: bytes = KEY) -> str:
    return PII_FORMATS[kind].permute(value, Permutation(key))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_permutation_covers_range_and_is_invertible(size):
    permutation = Permutation(KEY)
    permuted = [permutation.of_number(value, size, "tweak") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        permutation.inverse().of_number(output, size, "tweak") for output in permuted
    ] == list(range(size))
    assert size < 10 or permuted != [
        permutation.of_number(value, size, "other") for value in range(size)
    ]


def test_pseudonym_is_consistent_across_formats():
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonymize("card", value))
                for value in VALUES["card"][:2]
            }
        )
        == 1
    )
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonymize("phone", value))[-10:]
                for value in VALUES["phone"][:3]
            }
        )
        == 1
    )
    dates_with_formats = zip(VALUES["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])
    assert (
        len(
            {
                datetime.strptime(pseudonymize("date", value), fmt)
                for value, fmt in dates_with_formats
            }
        )
        == 1
    )
    assert pseudonymize("email", "JO@a.example").lower() == pseudonymize(
        "email", "jo@a.example"
    )


def test_pseudonyms_are_valid_distinct_and_key_dependent():
    assert passes_luhn(pseudonymize("card", VALUES["card"][0]))
    iban = pseudonymize("iban", VALUES["iban"][1])
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
    days = [
        (date(2000, 1, 1) + timedelta(offset)).isoformat() for offset in range(2_000)
    ]
    assert len({date.fromisoformat(pseudonymize("date", day)) for day in days}) == len(
        days
    )
    for kind, values in VALUES.items():
        assert (
            len(
                {
                    values[0],
                    pseudonymize(kind, values[0]),
                    pseudonymize(kind, values[0], OTHER_KEY),
                }
            )
            == 3
        )


def test_replaces_only_valid_pii_consistently_across_documents(spark):
    cases = [(kind, value) for kind, values in VALUES.items() for value in values] * 2
    texts = [f"😀 see ({value}). {INVALID_PII_TEXT}" for _, value in cases]
    pseudonymized_rows = sorted(
        pseudonyms.pseudonymize(
            create_corpus_df(spark, make_document_rows(texts)).repartition(4), KEY
        ).collect()
    )
    for (kind, value), text, row in zip(cases, texts, pseudonymized_rows):
        assert [tuple(span) for span in row.spans] == [(kind, 7, 7 + len(value))]
        assert row.text == text.replace(value, pseudonymize(kind, value), 1) and shape(
            row.text
        ) == shape(text)


def test_detects_pii_next_to_numbers_and_ignores_year_sequences(spark):
    cases = [
        ("card", "4111 1111 1111 1111", "since 2024 {} 123"),
        ("card", "2221-0000-0000-0009", "1999 0042 {} 2031"),
        ("iban", "BE68 5390 0754 7034", "to {} 100 EUR"),
        ("iban", "AT61 1904 3002 3457 3201", "{} BANK 2024"),
        ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "{} EUR"),
    ]
    year_sequences = [
        " ".join(str(start_year + offset) for offset in range(4))
        for start_year in range(1990, 2060)
    ]
    rows = make_document_rows(
        [*(template.format(value) for _, value, template in cases), *year_sequences]
    )
    pseudonymized_df = pseudonyms.pseudonymize(create_corpus_df(spark, rows), KEY)
    expected = [
        *(
            template.format(pseudonymize(kind, value))
            for kind, value, template in cases
        ),
        *year_sequences,
    ]
    assert_same_rows(pseudonymized_df.select("doc_id", "text"), enumerate(expected))
    assert_same_rows(
        pseudonyms.depseudonymize(pseudonymized_df, KEY).select(*DOCUMENTS.columns),
        rows,
    )


def test_round_trip_restores_edge_cases_and_adjacent_values(spark):
    rng = random.Random(0)
    values = [
        *sum(VALUES.values(), []),
        *INVALID_PII_TEXT.split(", "),
        "2024-05-06T07:08",
    ]
    dense_texts = [
        "".join(
            rng.choice(values) + rng.choice([" ", ", ", "\n", ":"]) for _ in range(8)
        )
        for _ in range(300)
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(dense_texts, first_id=100)
    pseudonymized_df = pseudonyms.pseudonymize(
        add_conflicting_columns(create_corpus_df(spark, rows)), KEY
    )
    assert set(EDGE_CASE_ROWS) <= set(
        collect_rows(
            pseudonymized_df.filter("size(spans) = 0").select(*DOCUMENTS.columns)
        )
    )
    assert_same_rows(
        pseudonyms.depseudonymize(pseudonymized_df, KEY).select(*DOCUMENTS.columns),
        rows,
    )
    assert KEY.decode() not in pseudonymized_df._jdf.queryExecution().toString()


def test_replaces_all_pii_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    original_texts = {
        doc_id: text for doc_id, text, *_ in read_rows(sample_dir, DOCUMENTS)
    }
    pseudonymized_rows = collect_rows(
        queries.pseudonymized_documents(spark, sample_dir)
    )
    assert len(pseudonymized_rows) == len(original_texts) and any(
        count for _, _, count, _ in pseudonymized_rows
    )
    for doc_id, text, count, _ in pseudonymized_rows:
        pii_values = [
            value
            for value in pii_pattern.findall(original_texts[doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.split(text) == pii_pattern.split(original_texts[doc_id])


def test_rejects_short_key_and_unknown_pii_kind(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymize(create_corpus_df(spark, []), b"short")
    with pytest.raises(ValueError, match="shoe_size"):
        pseudonyms.pseudonymize(create_corpus_df(spark, []), KEY, ["card", "shoe_size"])
