"""Deterministic identifiers that stay the same when a request is reprocessed."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    overlay,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
)

from tradehall.functions import ColumnOrName, column

# The dashes, version and variant of a version 8 UUID, keyed by 1-based position.
_UUID_FIXED_CHARS = {9: b"-", 14: b"-8", 19: b"-8", 24: b"-"}
_UUID_LENGTH = 36

_HMAC_BLOCK_SIZE = 64
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}


def label(prefix: str, id_col: ColumnOrName) -> Column:
    """Build a prefixed identifier such as ``sale:17``."""
    return concat(lit(f"{prefix}:"), column(id_col).cast("string"))


def deterministic_uuid(prefix: str, id_col: ColumnOrName) -> Column:
    """Build a UUID (RFC 9562, version 8) from 120 bits of the SHA-1 hash of ``label(prefix, id_col)``.

    A random UUID would change on a task retry or batch replay, creating duplicate sales for one request.
    These ids cannot collide with existing random UUIDs because the version differs.
    """
    return _format_uuid(sha1(label(prefix, id_col)))


def hmac_uuid(
    spark: SparkSession, secret: str, prefix: str, id_col: ColumnOrName
) -> Column:
    """Like ``deterministic_uuid``, but uses HMAC-SHA-256 (RFC 2104) so the id cannot be guessed without ``secret``.

    The key is passed as a scalar subquery rather than a literal to keep it out of printed plans and event logs.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret must not be empty")
    key_block = (sha256(key).digest() if len(key) > _HMAC_BLOCK_SIZE else key).ljust(
        _HMAC_BLOCK_SIZE, b"\0"
    )
    pads = {
        name: [bytes(byte ^ mask for byte in key_block)]
        for name, mask in _HMAC_PADS.items()
    }
    padded_keys = spark.createDataFrame(pa.table(pads)).select(struct(*pads)).scalar()
    inner_hash = sha2(
        concat(padded_keys["inner"], label(prefix, id_col).cast("binary")), 256
    )
    return _format_uuid(sha2(concat(padded_keys["outer"], unhex(inner_hash)), 256))


def _format_uuid(digest: Column) -> Column:
    # Slice as binary so Spark can use byte offsets without decoding characters.
    uuid_bytes = substring(digest.cast("binary"), 1, _UUID_LENGTH)
    for pos, fixed_chars in _UUID_FIXED_CHARS.items():
        uuid_bytes = overlay(uuid_bytes, lit(fixed_chars), pos)
    return uuid_bytes.cast("string")
