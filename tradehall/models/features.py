"""Product feature extraction shared by the text models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, isnotnull, lit, transform

from tradehall.functions import text


def text_terms() -> Column:
    """Return the distinct words of the full name and description, prefixing name words to make them separate terms."""
    name_terms = transform(
        text.words("product_name"), lambda word: concat(lit("name:"), word)
    )
    return concat(name_terms, text.words("product_description"))


def get_named_submissions(product_submissions: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns`` from submissions with a product name, deduplicated by ``request_id``."""
    named_submissions = product_submissions.filter(isnotnull("product_name"))
    # Deduplication partitions the rows by request_id, so aggregating a submission's terms needs no further shuffle.
    return named_submissions.select("request_id", *columns).dropDuplicates(
        ["request_id"]
    )
