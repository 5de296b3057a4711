import json
import math
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.shop import (
    ADMIN_ID,
    HIGHER_PRICED_LAMP,
    DESK,
    LAMP,
    PRODUCT_ROWS,
    SELLER_ID,
    document,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    run_with_interruptions,
    select,
    count_shuffled_rows,
    stopping,
)
from tradehall.catalog import export, loading, maintenance, queries, search, submissions
from tradehall.catalog.documents import (
    REJECTED_DOCUMENTS,
    SUCCESS_MESSAGE,
    decode_documents,
)
from tradehall.catalog.listings import scan_products
from tradehall.schemas import (
    INITIAL_PRODUCTS,
    PRODUCT_DOCUMENTS,
    PRODUCT_SUBMISSIONS,
    PRODUCTS,
    SESSIONS,
    USERS,
)
from tradehall.sources.warehouse import MissingTableError

FLOAT32_PRICE = 49.9900016784668

# Synthetic invalid payloads and their expected error messages.
ERRORS_BY_PAYLOAD = {
    None: "payload is not a JSON object",
    document("p")[:-1]: "payload is not a JSON object",
    f"[{document('p')}]": "payload is not a JSON object",
    document("p", category=None): "category is absent or null",
    document("p", price="12,50"): "price is not a number",
    document("p", price=math.nan): "price is not a number",
    document("p", price=1e39): "price is too large for a 32-bit float",
    document("p", seller_id=12.9): "seller_id is not a 64-bit integer",
    document("p", seller_id=2**63): "seller_id is not a 64-bit integer",
}


def create_documents_df(spark, payloads):
    """Create a DataFrame of documents spaced one hour apart, with IDs starting at 0."""
    return create_df(
        spark,
        PRODUCT_DOCUMENTS,
        [(i, at(hours=i), payload) for i, payload in enumerate(payloads)],
    )


def as_exported(product: tuple) -> tuple:
    return *product[:6], *(
        f"{timestamp.isoformat(timespec='milliseconds')}Z" for timestamp in product[6:]
    )


def to_decoded_row(fields: dict) -> tuple:
    assert list(fields) == [
        column for column in PRODUCTS.columns if fields.get(column) is not None
    ]
    return tuple(
        float(fields[column]) if column == "price" else fields.get(column)
        for column in PRODUCTS.columns
    )


def test_init_products_replaces_catalog_with_seed_products(shop):
    loading.init_products(shop, load_time=at())
    assert_same_rows(
        scan_products(shop),
        [(*product, at(), at()) for product in loading.SEED_PRODUCTS],
    )


def test_load_with_null_required_field_preserves_existing_catalog(spark, shop):
    with pytest.raises(SparkRuntimeException, match="products.category"):
        loading.init_products(
            shop,
            create_df(spark, INITIAL_PRODUCTS, [("p", "Chair", None, None, 1.0, 1)]),
        )
    assert_same_rows(scan_products(shop), PRODUCT_ROWS)


def test_jobs_fail_without_writing_when_catalog_is_missing(spark, warehouse):
    documents_df = create_documents_df(spark, ERRORS_BY_PAYLOAD)
    account_dfs = (SESSIONS.empty(spark), USERS.empty(spark))
    for job in (
        lambda: loading.append_products(warehouse, INITIAL_PRODUCTS.empty(spark)),
        lambda: loading.add_product(warehouse, document("p")),
        lambda: loading.ingest_products(warehouse, documents_df),
        lambda: loading.upsert_products(warehouse, documents_df),
        lambda: submissions.submit_products(
            warehouse, PRODUCT_SUBMISSIONS.empty(spark), *account_dfs
        ),
    ):
        with pytest.raises(MissingTableError):
            job()
    assert not Path(warehouse.location).exists()


def test_decode_reports_reason_for_each_invalid_document(spark):
    assert_same_rows(
        decode_documents(create_documents_df(spark, ERRORS_BY_PAYLOAD)).select(
            "payload", "reason"
        ),
        ERRORS_BY_PAYLOAD.items(),
    )


def test_decode_accepts_quoted_numbers_and_distinguishes_missing_from_null_description(
    spark,
):
    payloads = [
        document(
            "a", price="-1.5", seller_id="12", extra={"product_description": None}
        ),
        document("b", product_description=None, product_name=7),
    ]
    assert_same_rows(
        decode_documents(create_documents_df(spark, payloads)).select(
            *INITIAL_PRODUCTS.columns
        ),
        [
            ("a", "Chair", "", "Seats", -1.5, 12),
            ("b", "7", None, "Seats", FLOAT32_PRICE, SELLER_ID),
        ],
    )


def test_document_decoding_and_validation_match_reference_sql(spark, data_dir):
    decoded_df = (
        queries.decode_product_documents(spark, data_dir)
        .filter("reason IS NULL")
        .drop("reason")
    )
    valid_rows = select(
        data_dir, "SELECT * EXCLUDE (is_valid) FROM checked_documents WHERE is_valid"
    )
    assert_same_rows(decoded_df, valid_rows)

    outcomes = queries.product_document_outcomes(spark, data_dir).collect()
    invalid_rows = select(
        data_dir,
        "SELECT document_id, 'error', NULL FROM checked_documents WHERE NOT is_valid",
    )
    assert_same_rows(
        [row[:3] for row in outcomes],
        [(row[0], "success", row[2]) for row in valid_rows] + invalid_rows,
    )
    assert all(
        row.message and (row.message == SUCCESS_MESSAGE) == (row.status == "success")
        for row in outcomes
    )


def test_interrupted_ingest_appends_or_rejects_each_document_once(spark, shop):
    documents_df = create_documents_df(spark, [document("lamp"), "{"])
    run_with_interruptions(
        lambda: loading.ingest_products(shop, documents_df.union(documents_df))
    )
    appended_row = ("lamp", "Chair", "", "Seats", FLOAT32_PRICE, SELLER_ID, at(), at())
    assert_same_rows(scan_products(shop), [*PRODUCT_ROWS, appended_row])
    assert_same_rows(
        shop.read(REJECTED_DOCUMENTS), [(1, at(hours=1), "{", ERRORS_BY_PAYLOAD[None])]
    )


def test_upsert_moves_product_to_new_category_without_rewriting_other_partitions(
    spark, shop
):
    documents_df = create_documents_df(
        spark, [document("lamp", price=1), document("lamp", price=2)]
    )
    unaffected_files = scan_products(shop, [DESK[3]]).inputFiles()
    run_with_interruptions(lambda: loading.upsert_products(shop, documents_df))
    upserted_row = (
        "lamp",
        "Chair",
        "",
        "Seats",
        2.0,
        SELLER_ID,
        at(days=-30),
        at(hours=1),
    )
    assert_same_rows(scan_products(shop), [upserted_row, DESK])
    assert scan_products(shop, ["Lighting", "lighting "]).inputFiles() == []
    assert scan_products(shop, [DESK[3]]).inputFiles() == unaffected_files


def test_interrupted_submission_job_processes_each_request_once(spark, shop):
    tokens = ["seller", "admin", "customer", "orphan", "unknown", None]
    requests = [
        (request_id, at(), token, "Chair", "", "Seats", 49.99)
        for request_id, token in enumerate(tokens)
    ]
    requests = create_df(
        spark,
        PRODUCT_SUBMISSIONS,
        [*requests, requests[0], (6, at(), None, "Chair", None, "Seats", 1.0)],
    )
    run_with_interruptions(
        lambda: submissions.submit_products(
            shop, requests, shop.read(SESSIONS), shop.read(USERS)
        )
    )

    rejected_df = shop.read(submissions.REJECTED_SUBMISSIONS).select(
        "request_id", "status"
    )
    assert_same_rows(rejected_df, [(2, 403), (3, 404), (4, 401), (5, 401), (6, 422)])
    listings_df = scan_products(shop, ["Seats"]).select("seller_id", "price")
    assert_same_rows(
        listings_df, [(SELLER_ID, FLOAT32_PRICE), (ADMIN_ID, FLOAT32_PRICE)]
    )


def test_interrupted_deduplication_archives_each_removed_row_once(spark, shop):
    shop.append(PRODUCTS, create_df(spark, PRODUCTS, [LAMP, LAMP]))
    run_with_interruptions(lambda: maintenance.deduplicate_catalog(shop))
    assert_same_rows(scan_products(shop), [LAMP, DESK])
    duplicates_df = shop.read(maintenance.SHADOWED_PRODUCTS).select(
        *PRODUCTS.columns, "copies"
    )
    assert_same_rows(duplicates_df, [(*LAMP, 2), (*HIGHER_PRICED_LAMP, 1)])


def test_replayed_document_does_not_restore_row_removed_by_deduplication(spark, shop):
    documents_df = create_documents_df(spark, [document("lamp")])
    loading.ingest_products(shop, documents_df)
    maintenance.deduplicate_catalog(shop)
    loading.ingest_products(shop, documents_df)
    assert_same_rows(scan_products(shop), [LAMP, DESK])


def test_documents_are_not_reingested_after_upsert_merges_their_rows(spark, shop):
    documents_df = create_documents_df(
        spark, [document("stool", price=1), document("stool", price=2)]
    )
    loading.ingest_products(shop, documents_df)
    loading.upsert_products(shop, PRODUCT_DOCUMENTS.empty(spark))
    loading.ingest_products(shop, documents_df)
    assert_same_rows(scan_products(shop, ["Seats"]).select("price"), [(1.0,)])


def test_ingest_interrupted_before_final_write_deduplicates_by_origin_on_retry(
    spark, shop
):
    documents_df = create_documents_df(spark, [document("lamp"), document("stool")])
    with stopping(after_writes=3), pytest.raises(Stopped):
        loading.ingest_products(shop, documents_df)
    assert scan_products(shop, ["Seats"]).count() == 2
    maintenance.deduplicate_catalog(shop)
    loading.ingest_products(shop, documents_df)
    assert_same_rows(scan_products(shop, ["Seats"]).select("product_id"), [("stool",)])


def test_missing_description_defaults_to_empty_despite_unquoted_nan_in_ignored_field(
    spark,
):
    payloads = [
        document("a", extra=math.nan),
        document("b", extra=[math.inf], product_description=None),
    ]
    decoded_df = decode_documents(create_documents_df(spark, payloads))
    assert_same_rows(
        decoded_df.select("product_id", "product_description"), [("a", ""), ("b", None)]
    )


def test_append_preserves_existing_rows(spark, shop):
    loading.append_products(
        shop,
        create_df(spark, INITIAL_PRODUCTS, [("p", "Chair", None, "", 49.99, 1)]),
        at(),
    )
    assert_same_rows(
        scan_products(shop),
        [*PRODUCT_ROWS, ("p", "Chair", None, "", FLOAT32_PRICE, 1, at(), at())],
    )


def test_search_index_stays_in_sync_after_appends_and_interruptions(spark, shop):
    search.update_search_index(shop, scan_products(shop))
    older_lamp = ("lamp", "Oak LAMP", "lamp, ÉTÉ-7", *LAMP[3:6], at(days=-99), at())
    shop.append(
        PRODUCTS,
        create_df(spark, PRODUCTS, [older_lamp, ("mute", "?!", None, *LAMP[3:]), DESK]),
    )
    run_with_interruptions(
        lambda: search.update_search_index(shop, scan_products(shop))
    )

    lamp_postings = [
        ("oak", "lamp", 1, 0, 2),
        ("lamp", "lamp", 1, 1, 1),
        ("été", "lamp", 0, 1, 1),
        ("7", "lamp", 0, 1, 1),
    ]
    assert_same_rows(
        search.search_index(shop),
        [*lamp_postings, ("desk", "desk", 1, 0, 1), ("oak", "desk", 0, 1, 2)],
    )
    assert_same_rows(search.search_products(shop, "Lamp, oak oak"), [("lamp", 2, 1)])
    assert_same_rows(search.search_products(shop, "?"), [])


def test_indexing_counts_terms_map_side_and_shuffles_each_posting_once(
    spark, warehouse
):
    terms = [f"w{i}" for i in range(300)]
    product_ids = [f"p{i}" for i in range(10)]
    products_df = create_df(
        spark,
        PRODUCTS,
        [(product, "W7 w7", " ".join(terms * 3), *LAMP[3:]) for product in product_ids],
    )
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: search.update_search_index(warehouse, products_df)
    )
    expected = [
        (term, product, 2 * (term == "w7"), 3, len(product_ids))
        for term in terms
        for product in product_ids
    ]
    assert_same_rows(search.search_index(warehouse), expected)
    assert shuffled_row_count < 1.1 * len(expected)


def test_replayed_submission_does_not_reinsert_updated_product(spark, shop):
    request_df = create_df(
        spark, PRODUCT_SUBMISSIONS, [(1, at(), "seller", "Chair", "", "Seats", 1.0)]
    )
    submissions.submit_products(shop, request_df, shop.read(SESSIONS), shop.read(USERS))
    loading.upsert_products(
        shop,
        create_documents_df(
            spark, [document(scan_products(shop, ["Seats"]).first().product_id)]
        ),
    )
    submissions.submit_products(shop, request_df, shop.read(SESSIONS), shop.read(USERS))
    assert_same_rows(scan_products(shop, ["Seats"]).select("price"), [(FLOAT32_PRICE,)])


def test_merge_category_spellings_changes_only_category(shop):
    maintenance.merge_category_spellings(shop)
    assert_same_rows(
        scan_products(shop),
        [LAMP, (*HIGHER_PRICED_LAMP[:3], "Lighting", *HIGHER_PRICED_LAMP[4:]), DESK],
    )


def test_rows_with_invalid_prices_are_quarantined(spark, warehouse):
    invalid_price_row = (*DESK[:4], math.inf, *DESK[5:])
    maintenance.repair_prices(
        warehouse, create_df(spark, PRODUCTS, [LAMP, invalid_price_row])
    )
    assert_same_rows(
        warehouse.read(maintenance.INVALID_PRICES).select(*PRODUCTS.columns),
        [invalid_price_row],
    )
    repaired_df = (
        warehouse.read(maintenance.PRODUCTS_IN_CENTS)
        .select(*PRODUCTS.columns)
        .drop("price")
    )
    assert_same_rows(
        repaired_df, [product[:4] + product[5:] for product in (LAMP, DESK)]
    )


def test_json_export_round_trips_to_stored_rows(spark, data_dir):
    exported_rows = queries.export_products_json(spark, data_dir).collect()
    expected = [
        as_exported(product) for product in select(data_dir, "SELECT * FROM products")
    ]
    assert_same_rows([row[:8] for row in exported_rows], expected)
    assert_same_rows(
        [to_decoded_row(json.loads(row.document)) for row in exported_rows], expected
    )
    assert all(
        row.field_count == 7 + (row.product_description is not None)
        for row in exported_rows
    )


def test_export_fails_if_output_path_exists(shop, tmp_path):
    export.export_products(scan_products(shop), str(tmp_path / "export"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export.export_products(scan_products(shop), str(tmp_path / "export"))


def test_paginated_export_contains_each_product_once_in_order(
    spark, data_dir, tmp_path
):
    page_size, expected, listings = (
        3,
        [],
        select(data_dir, "SELECT * FROM listings ORDER BY category, product_id"),
    )
    for category, products in groupby(listings, key=lambda product: product[3]):
        product_ids = [product[0] for product in products]
        pages = [
            product_ids[start : start + page_size]
            for start in range(0, len(product_ids), page_size)
        ]
        expected += [
            (category, page_number, len(page), page[0], page[-1])
            for page_number, page in enumerate(pages, start=1)
        ]

    products = spark.read.parquet(f"{data_dir}/products.parquet")
    pages = sorted(
        collect_rows(export.export_pages(products, str(tmp_path / "pages"), page_size))
    )
    assert [page[:5] for page in pages] == expected
    exported_rows = [
        to_decoded_row(fields) for page in pages for fields in json.loads(page[5])
    ]
    assert [product[0] for product in exported_rows] == [
        product[0] for product in listings
    ]
    assert_same_rows(exported_rows, map(as_exported, listings))
