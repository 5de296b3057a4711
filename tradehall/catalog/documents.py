"""Parse and validate JSON product documents, producing catalog rows or rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    when,
)

from tradehall.functions import ids, money
from tradehall.functions.documents import parse_json_object
from tradehall.schemas import INITIAL_PRODUCTS, PRODUCT_DOCUMENTS, TEXT, request_log
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import required

SUCCESS_MESSAGE = "Product added successfully"

VALID_DOCUMENTS = request_log(
    "valid_documents", required("product_id", TEXT), id_column="document_id"
)
REJECTED_DOCUMENTS = PRODUCT_DOCUMENTS.plus(
    required("reason", TEXT), name="rejected_documents"
)

# Spark's casts are more lenient than these patterns: they parse "1d" and "0x1p3" as numbers.
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*$"
_INTEGER_PATTERN = r"^\s*[+-]?\d++\s*$"


class InvalidDocumentError(ValueError):
    """Raised when a JSON product document fails validation."""


def decode_documents(product_documents: DataFrame) -> DataFrame:
    """Deduplicate product documents and decode them into typed columns, setting ``reason`` on invalid ones."""
    return decode_payloads(
        product_documents.select(*PRODUCT_DOCUMENTS.columns).distinct()
    )


def decode_payloads(documents: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` into product columns. Invalid rows get a ``reason`` and null product columns.

    Numbers may be quoted, and any value in a text field is read as a string. A missing description defaults
    to an empty string, while an explicit null stays null.
    """
    parsed = parse_json_object(
        documents, "payload", dict.fromkeys(INITIAL_PRODUCTS.columns, "string"), "body"
    )
    body = col("body")
    description_absent = ~map_contains_key(
        from_json("payload", "map<string, string>"), "product_description"
    )
    typed = parsed.withColumns(
        {
            "product_id": body.product_id,
            "product_name": body.product_name,
            "product_description": coalesce(
                body.product_description, when(description_absent, "")
            ),
            "category": body.category,
            "price": money.to_float32(
                when(body.price.rlike(_NUMBER_PATTERN), body.price).try_cast("double")
            ),
            "seller_id": when(
                body.seller_id.rlike(_INTEGER_PATTERN), body.seller_id
            ).try_cast("long"),
        }
    ).withColumn("reason", _first_validation_error(body))
    product_columns = [
        when(isnull("reason"), col(name)).alias(name)
        for name in INITIAL_PRODUCTS.columns
    ]
    return typed.select(*documents.columns, *product_columns, "reason")


def _first_validation_error(body: Column) -> Column:
    error = when(body.isNull(), "payload is not a JSON object")
    for field in INITIAL_PRODUCTS.fields:
        if not field.nullable:
            error = error.when(
                body[field.name].isNull(), f"{field.name} is absent or null"
            )
    error = error.when(isnull("price"), "price is not a number")
    error = error.when(
        ~money.is_finite("price"), "price is too large for a 32-bit float"
    )
    return error.when(isnull("seller_id"), "seller_id is not a 64-bit integer")


def to_products(decoded: DataFrame) -> DataFrame:
    """Convert valid documents to catalog rows, using ``received_at`` as the creation and update time."""
    received_at = col("received_at")
    return decoded.filter(isnull("reason")).withColumns(
        {
            "created_at": received_at,
            "updated_at": received_at,
            "origin": ids.label("document", "document_id"),
        }
    )


def quarantine_invalid_documents(
    warehouse: Warehouse, product_documents: DataFrame
) -> DataFrame:
    """Quarantine invalid documents with their payload and reason, and return the valid ones as catalog rows."""
    is_invalid = isnotnull("reason")
    decoded = decode_documents(product_documents).withColumn(
        "payload", when(is_invalid, col("payload"))
    )
    decoded = materialize(decoded)
    warehouse.append_new(REJECTED_DOCUMENTS, decoded.filter(is_invalid))
    return to_products(decoded)


def check_documents(warehouse: Warehouse, product_documents: DataFrame) -> None:
    """Validate documents and record the results without modifying the catalog."""
    warehouse.append_new(
        VALID_DOCUMENTS, quarantine_invalid_documents(warehouse, product_documents)
    )


def document_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the validation result of every document checked so far, as reported to its sender."""
    results = warehouse.read(VALID_DOCUMENTS).unionByName(
        warehouse.read(REJECTED_DOCUMENTS), allowMissingColumns=True
    )
    return outcomes(results, "document_id")


def outcomes(decoded: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from decoded documents, along with their ``status``, ``product_id`` and ``message``."""
    status = when(isnull("reason"), "success").otherwise("error").alias("status")
    return decoded.select(
        *columns,
        status,
        "product_id",
        coalesce("reason", lit(SUCCESS_MESSAGE)).alias("message"),
    )
