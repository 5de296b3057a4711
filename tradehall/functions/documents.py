"""JSON parsing and serialization."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    to_json,
    when,
)

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_json_document(value: Column) -> Column:
    """Serialize to single-line JSON, omitting null fields and truncating timestamps to milliseconds."""
    return to_json(
        value, {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": "true"}
    )


def parse_json_object(
    df: DataFrame, payload_col: str, fields: Mapping[str, str], output_col: str
) -> DataFrame:
    """Parse ``fields`` from ``payload_col`` into the struct ``output_col``; null unless it is exactly one JSON object.

    ``from_json`` stops after the first value, so it accepts an object followed by trailing content.
    To detect this, the payload is wrapped in an array that must end with a sentinel holding the payload's hash.
    """
    payload_hash = F.hash(payload_col)
    wrapped = concat(
        lit("["), payload_col, lit(',{"_seal":'), payload_hash.cast("string"), lit("}]")
    )
    fields_ddl = "".join(f"{field}:{data_type}," for field, data_type in fields.items())
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}_seal:int>>", {"allowSingleQuotes": "false"}
    )
    is_single_object = (size("_values") == 2) & (
        get("_values", 1)["_seal"] == payload_hash
    )
    # The explode blocks predicate pushdown, so downstream filters do not each re-parse the payload.
    return (
        df.withColumn("_values", explode(array(parsed)))
        .withColumn(output_col, when(is_single_object, get("_values", 0)))
        .drop("_values")
    )
