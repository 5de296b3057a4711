"""An inverted index of the catalog, hash-partitioned by word so a search reads only a few index partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tradehall.catalog.listings import get_first_listings
from tradehall.functions import text
from tradehall.operators.joins import SkewHint, lookup
from tradehall.schemas import INT, LONG, TEXT
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import Warehouse
from tradehall.table import Table, required

NUM_INDEX_PARTITIONS = 32

# Each posting stores a hash of its product's text (``edition``) and that version's posting count (``entries``),
# so stale postings and partial appends can be detected without separate metadata.
SEARCH_INDEX = Table(
    "search_index",
    (
        required("word", TEXT),
        required("product_id", TEXT),
        required("name_count", LONG),
        required("description_count", LONG),
        required("edition", LONG),
        required("entries", INT),
        required("shelf", INT),
    ),
    partition_by="shelf",
)

_PRODUCT_VERSION_KEY = ["product_id", "edition"]


def update_search_index(warehouse: Warehouse, products: DataFrame) -> None:
    """Build or incrementally update the inverted index, tokenizing only new, changed or partially indexed products."""
    warehouse.create(SEARCH_INDEX)
    product_texts = get_first_listings(products).select(
        "product_id", "product_name", "product_description"
    )
    listings = materialize(
        product_texts.withColumn(
            "edition", xxhash64("product_name", "product_description")
        )
    )
    is_complete = (count("*") == F.max("entries")).alias("whole")
    indexed_versions = (
        warehouse.read(SEARCH_INDEX).groupBy(*_PRODUCT_VERSION_KEY).agg(is_complete)
    )
    current_versions = listings.select(
        *_PRODUCT_VERSION_KEY, lit(True).alias("current")
    )
    is_valid = (col("whole") & isnotnull("current")).alias("sound")
    version_status = materialize(
        indexed_versions.join(current_versions, _PRODUCT_VERSION_KEY, "left").select(
            *_PRODUCT_VERSION_KEY, is_valid
        )
    )

    invalid_versions = version_status.filter("NOT sound")
    if not invalid_versions.isEmpty():
        affected_partitions = SEARCH_INDEX.partitions_of(
            lookup(
                warehouse.read(SEARCH_INDEX),
                invalid_versions,
                _PRODUCT_VERSION_KEY,
                "left_semi",
            )
        )
        valid_postings = lookup(
            warehouse.read(SEARCH_INDEX, affected_partitions),
            invalid_versions,
            _PRODUCT_VERSION_KEY,
            "left_anti",
        )
        warehouse.replace_partitions(SEARCH_INDEX, affected_partitions, valid_postings)
    warehouse.append(
        SEARCH_INDEX,
        _build_postings(
            listings.join(
                version_status.filter("sound"), _PRODUCT_VERSION_KEY, "left_anti"
            )
        ),
    )


def search_index(warehouse: Warehouse) -> DataFrame:
    """Return the stored index with each word's document frequency (the number of products containing it)."""
    postings = warehouse.read(SEARCH_INDEX).select(
        "word", "product_id", "name_count", "description_count"
    )
    doc_frequencies = postings.groupBy("word").agg(count("*").alias("word_products"))
    return lookup(
        postings, doc_frequencies, "word", skew=SkewHint(postings, "product_id")
    )


def search_products(warehouse: Warehouse, words: str) -> DataFrame:
    """Find products containing every query term, with total occurrence counts for the name and description."""
    [query_terms] = (
        warehouse.spark.range(1)
        .select(array_distinct(text.tokenize(lit(words))))
        .first()
    )
    partition_filter = col("shelf").isin(
        [_index_partition(lit(term)) for term in query_terms]
    )
    postings = warehouse.read(SEARCH_INDEX).filter(
        partition_filter & col("word").isin(query_terms)
    )
    count_aggs = (
        F.sum(col_name).alias(col_name)
        for col_name in ("name_count", "description_count")
    )
    matches = postings.groupBy("product_id").agg(*count_aggs, count("*").alias("found"))
    return matches.filter(col("found") == len(query_terms)).drop("found")


def _build_postings(listings: DataFrame) -> DataFrame:
    """Build postings by run-length encoding each row's sorted tokens, so a task holds one product at a time."""
    occurrences = concat(
        _occurrences("product_name", True), _occurrences("product_description", False)
    )
    tokenized = listings.select(
        *_PRODUCT_VERSION_KEY, sort_array(occurrences).alias("words")
    )

    def word_at(pos: Column) -> Column:
        return get("words", pos)["word"]

    def build_posting(start: Column, stop: Column) -> Column:
        name_count = size(
            F.filter(
                sequence(start, stop - 1), lambda pos: get("words", pos)["in_name"]
            )
        )
        counts = name_count.alias("name_count"), (stop - start - name_count).alias(
            "description_count"
        )
        return struct(word_at(start).alias("word"), *counts)

    positions = sequence(lit(0), size("words"))
    with_bounds = tokenized.withColumn(
        "bounds",
        F.filter(positions, lambda pos: ~word_at(pos).eqNullSafe(word_at(pos - 1))),
    )
    num_postings = greatest(size("bounds") - 1, lit(0))
    postings = zip_with(
        F.slice("bounds", 1, num_postings),
        F.slice("bounds", 2, num_postings),
        build_posting,
    )
    with_postings = with_bounds.select(
        *_PRODUCT_VERSION_KEY, num_postings.alias("entries"), postings.alias("runs")
    )
    return (
        with_postings.select(*_PRODUCT_VERSION_KEY, "entries", inline_outer("runs"))
        .filter(isnotnull("word"))
        .withColumn("shelf", _index_partition(col("word")))
    )


def _occurrences(col_name: str, in_name: bool) -> Column:
    in_name_flag = lit(in_name).alias("in_name")
    return transform(
        text.tokenize(col_name), lambda word: struct(word.alias("word"), in_name_flag)
    )


def _index_partition(word: Column) -> Column:
    return pmod(F.hash(word), lit(NUM_INDEX_PARTITIONS))
