"""Replace PII with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the original value, so the mapping is one-to-one and consistent across
documents and runs, with no lookup table or shuffle. Anyone with the key can reverse it.
"""

from collections.abc import Collection
from functools import partial
from re import Match

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from tradehall.llm.batches import apply_text_udf
from tradehall.llm.corpus import flatten_documents
from tradehall.llm.feistel import Permutation
from tradehall.llm.personal_formats import PII_PATTERN, PII_FORMATS

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Replace valid PII values of the given ``kinds`` in ``text`` and record their positions in ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, valid for both the input and
    output text. Values that fail validation are left unchanged. If matches overlap, the leftmost is used. Text is
    never truncated, null text stays null, and duplicate rows get identical results. Other columns pass through,
    including nulls, except an existing ``spans`` column. Empty input gives empty output.

    The key is sent to executors in the task closure and never appears in a query plan.
    """
    return _rewrite_documents(docs, Permutation(key), kinds)


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds."""
    return _rewrite_documents(docs, Permutation(key).inverse(), kinds)


def _rewrite_documents(
    docs: DataFrame, permutation: Permutation, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - PII_FORMATS.keys():
        raise ValueError(
            f"unknown kinds of personal data: {', '.join(sorted(unknown))}"
        )
    result = apply_text_udf(
        partial(_rewrite_texts, permutation, frozenset(kinds)), _RESULT_SCHEMA
    )
    nested = docs.select(struct("*").alias("doc"), result.alias("result"))
    return flatten_documents(
        nested,
        text=when(isnotnull("doc.text"), col("result.text")),
        spans=col("result.spans"),
    )


def _rewrite_texts(
    permutation: Permutation, kinds: frozenset[str], texts: pa.Array
) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, "[0-9@]")
    spans: list[list] = [[] for _ in range(len(texts))]

    def replace_match(row: int, match: Match) -> str:
        kind = match.lastgroup
        pseudonym = (
            PII_FORMATS[kind].permute(match[0], permutation) if kind in kinds else None
        )
        if pseudonym is None:
            return match[0]
        spans[row].append((kind, *match.span()))
        return pseudonym

    rewritten = [
        PII_PATTERN.sub(partial(replace_match, row), texts[row].as_py())
        for row in np.flatnonzero(is_candidate)
    ]
    texts = pc.replace_with_mask(texts, is_candidate, pa.array(rewritten, texts.type))
    return pa.StructArray.from_arrays(
        [texts, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
    )
