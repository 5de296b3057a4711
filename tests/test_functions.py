import hashlib
import hmac
import math
import re
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import lit, struct

from tests.support import at, create_df_with_columns
from tradehall.functions import ids, money, text, times
from tradehall.functions.documents import to_json_document, parse_json_object


def evaluate_expression(spark, expression, values) -> list:
    """Evaluate an expression on the ``value`` column and return the results in input order."""
    return [
        row[0]
        for row in create_df_with_columns(
            spark, "value", [(value,) for value in values]
        )
        .select(expression)
        .collect()
    ]


def test_deterministic_uuids_are_valid_and_unique_per_source_id_and_kind(spark):
    source_ids = [0, 1, -1, 2**63 - 1]
    sale_ids, product_ids = (
        evaluate_expression(spark, ids.deterministic_uuid(kind, "value"), source_ids)
        for kind in ("sale", "product")
    )
    assert len({*sale_ids, *product_ids}) == 8
    for source_id, sale_id in zip(source_ids, sale_ids):
        parsed = uuid.UUID(sale_id)
        assert (str(parsed), parsed.version, parsed.variant) == (
            sale_id,
            8,
            uuid.RFC_4122,
        )
        assert sale_id[:8] == hashlib.sha1(f"sale:{source_id}".encode()).hexdigest()[:8]


def test_hmac_uuid_matches_digest_and_does_not_leak_key_in_query_plans(spark):
    # These secrets are dummy test values.
    for secret in ("made-up secret", "é" * 100):
        token_df = spark.range(7, 8).select(
            ids.hmac_uuid(spark, secret, "session", "id").alias("token")
        )
        [token], digest = (
            token_df.first(),
            hmac.new(secret.encode(), b"session:7", "sha256").hexdigest(),
        )
        assert (token[:8], token[-12:], uuid.UUID(token).version) == (
            digest[:8],
            digest[24:36],
            8,
        )
        plans = token_df._jdf.queryExecution().toString()
        assert secret not in plans and not re.search("[0-9A-Fa-f]{32}", plans)


def test_round_to_cents_rounds_decimal_representation_half_away_from_zero(spark):
    expected = {
        49.9900016784668: "49.99",
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        0.004: "0.00",
    }
    assert evaluate_expression(spark, money.round_to_cents("value"), expected) == [
        Decimal(amount) for amount in expected.values()
    ]


def test_round_to_cents_returns_null_for_invalid_prices(spark):
    assert (
        evaluate_expression(
            spark,
            money.round_to_cents("value"),
            [math.nan, math.inf, -1e15, 1e300, None],
        )
        == [None] * 5
    )


def test_to_float32_rounds_to_single_precision_and_overflows_to_infinity(spark):
    assert evaluate_expression(
        spark, money.to_float32("value"), [49.99, 0.5, 1e39]
    ) == [49.9900016784668, 0.5, math.inf]


def test_is_positive_accepts_only_finite_prices_above_zero(spark):
    prices = [0.01, 0.0, -1.0, math.inf, math.nan]
    assert evaluate_expression(spark, money.is_positive("value"), prices) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_folded_only_lowercases_and_trims_spaces(spark):
    assert evaluate_expression(
        spark, text.folded("value"), [" ÉVA  B ", "\tAnn\n", "  "]
    ) == ["éva  b", "\tann\n", ""]


def test_words_tokenizes_text_without_truncation(spark):
    texts = ["Red, red lamp-7", "x " * 50_000 + "Été", None]
    assert evaluate_expression(spark, text.words("value"), texts) == [
        ["red", "lamp", "7"],
        ["x", "été"],
        [],
    ]


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = at(hours=2, minutes=30)
    results = struct(
        times.floor("value", times.HOUR),
        times.elapsed(times.literal(at()), "value", times.SECOND),
        times.from_instant(times.to_instant("value")),
        times.week("value"),
        times.month("value"),
    )
    assert evaluate_expression(spark, results, [dst_gap_time]) == [
        (at(hours=2), 9_000, dst_gap_time, date(2025, 3, 3), date(2025, 3, 1))
    ]


def test_floor_rounds_pre_epoch_timestamps_down(spark):
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert evaluate_expression(
        spark, times.floor("value", times.DAY), [pre_epoch_time]
    ) == [datetime(1969, 12, 31)]


def test_time_zone_aware_literal_is_converted_to_utc(spark):
    aware_time = at(hours=3).replace(tzinfo=timezone(timedelta(hours=3)))
    assert evaluate_expression(spark, times.literal(aware_time), [0]) == [at()]


def test_to_json_document_omits_nulls_and_truncates_timestamps_to_milliseconds(spark):
    fields = struct(
        lit(None).cast("string").alias("gone"), lit("").alias("kept"), "value"
    )
    [document] = evaluate_expression(
        spark, to_json_document(fields), [at(hours=2, microseconds=120_999)]
    )
    assert document == '{"kept":"","value":"2025-03-09T02:00:00.120Z"}'


def test_parse_json_object_accepts_only_a_single_object(spark):
    # The invalid payloads are synthetic test data.
    valid = ['{"a": 1}', ' {"a": 1}\n', '{"_seal": "x", "b": {"a": 2}, "a": 1}']
    invalid = [
        None,
        "",
        "1",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]',
        "{'a': 1}",
    ]
    payloads_df = create_df_with_columns(
        spark, "payload", [(payload,) for payload in valid + invalid]
    )
    bodies = [
        row.body
        for row in parse_json_object(
            payloads_df, "payload", {"a": "int"}, "body"
        ).collect()
    ]
    assert [body and body.a for body in bodies] == [1] * len(valid) + [None] * len(
        invalid
    )
