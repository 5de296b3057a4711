"""Extract the two feature views of a document used for co-training, each as a sparse vector.

The *content* view holds bag-of-words features. The *metadata* view describes the document's source and
structure, without using any of its words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit

from tradehall.llm.batches import (
    apply_text_udf,
    hash_strings,
    sizes_to_offsets,
    pack_runs,
    split_words,
    unpack_runs,
)
from tradehall.llm.logistic import SparseRows

VIEWS = ("content", "metadata")
NUM_FEATURES = 2**16

_ENTRY_DTYPE = np.dtype([("column", "<u2"), ("value", "<f2")])
# The first indices are reserved for dense features; string features are hashed into the rest.
_NUM_DENSE_FEATURES = 16
# A word shape collapses each run of lowercase, uppercase or digits to one symbol, so "Wow!!" becomes "Aa!!".
_WORD_SHAPES = {r"[\p{Ll}\p{Lo}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "9"}
# Byte classes whose ratios are features: uppercase, digits, whitespace, sentence punctuation and other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\n",
    b".,;:'\"()-",
    b"!?#$%&*+/<=>@[\\]^_`{|}~",
)


def build_feature_views(
    postprocess: Callable[[pa.Array], pa.Array] = lambda views: views,
    return_type: str = "content binary, metadata binary",
) -> Column:
    """Build a struct of both views from the ``text``, ``source`` and ``lang`` columns, then apply ``postprocess``."""

    def extract_views(texts: pa.Array, *categoricals: pa.Array) -> pa.Array:
        return postprocess(
            pa.StructArray.from_arrays(
                [_extract_content_features(texts), _metadata(texts, categoricals)],
                VIEWS,
            )
        )

    return apply_text_udf(
        extract_views,
        return_type,
        *(concat_ws("=", lit(name), name) for name in ("source", "lang"))
    )


def unpack_view(packed: pa.Array | pa.ChunkedArray) -> SparseRows:
    entries, offsets = unpack_runs(packed, _ENTRY_DTYPE)
    return SparseRows(
        offsets,
        entries["column"].astype(np.intp),
        entries["value"].astype(np.float32),
        NUM_FEATURES,
    )


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Extract square-root relative frequencies of words and word shapes, plus repetition and length features."""
    words = split_words(texts)
    lengths = np.maximum(words.counts, 1)
    shapes = words.distinct
    for pattern, symbol in _WORD_SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)

    sparse_entries = []
    for columns in (
        _to_feature_indices(hash_strings(pc.utf8_lower(words.distinct))),
        _to_feature_indices(~hash_strings(shapes)),
    ):
        flat_indices, counts = np.unique(
            words.owners * NUM_FEATURES + columns[words.ids], return_counts=True
        )
        sparse_entries.append(
            (
                flat_indices // NUM_FEATURES,
                flat_indices % NUM_FEATURES,
                np.sqrt(counts / lengths[flat_indices // NUM_FEATURES]),
            )
        )
    distinct_ratio = np.bincount(sparse_entries[0][0], minlength=len(texts)) / lengths
    adjacent_repeat_ratio = (
        words.totals(
            np.diff(words.owners * len(words.distinct) + words.ids, prepend=-1) == 0
        )
        / lengths
    )
    return _pack_features(
        [distinct_ratio, np.sqrt(adjacent_repeat_ratio), 1 / np.sqrt(lengths)],
        sparse_entries,
    )


def _metadata(texts: pa.Array, categoricals: tuple[pa.Array, ...]) -> pa.Array:
    """Extract source, language, size, mean line length, compression ratio and byte class ratios."""
    docs = texts.cast(pa.large_binary()).to_pylist()
    sizes = np.array([len(doc) for doc in docs]) + 1
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    codec = pa.Codec("zstd", compression_level=1)
    compression_ratios = np.minimum(
        np.array([codec.compress(doc).size for doc in docs]) / sizes, 1
    )
    byte_ratios = [
        np.array([len(doc) - len(doc.translate(None, byte_class)) for doc in docs])
        / sizes
        for byte_class in _BYTE_CLASSES
    ]

    dense_features = [
        np.log(sizes) / 8,
        np.log(sizes / line_counts) / 8,
        np.log(compression_ratios) / 2,
        *np.sqrt(byte_ratios),
    ]
    rows = np.arange(len(texts))
    return _pack_features(
        dense_features,
        [
            (rows, _to_feature_indices(hash_strings(values)), np.full(len(texts), 0.25))
            for values in categoricals
        ],
    )


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (_NUM_DENSE_FEATURES + hashes % (NUM_FEATURES - _NUM_DENSE_FEATURES)).astype(
        np.int64
    )


def _pack_features(
    dense_features: list[np.ndarray],
    sparse_entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.Array:
    """Pack a bias term, dense features and sparse (rows, columns, values) entries into one binary per document."""
    doc_indices = np.arange(len(dense_features[0]))
    dense_entries = [
        (doc_indices, np.full(len(doc_indices), i), 2 * value)
        for i, value in enumerate([np.ones(len(doc_indices)), *dense_features])
    ]
    rows, columns, values = map(np.concatenate, zip(*dense_entries, *sparse_entries))
    order = np.argsort(rows, kind="stable")
    entries = np.empty(len(rows), _ENTRY_DTYPE)
    entries["column"], entries["value"] = columns[order], values[order]
    return pack_runs(entries, sizes_to_offsets(np.bincount(rows)))
