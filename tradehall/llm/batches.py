"""Utilities for processing text in size-bounded Arrow batches and tokenizing it into flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from tradehall.llm.corpus import text_or_empty

# Intermediate arrays use about 30x the memory of the input text, so limit how much a task processes at once.
SLICE_BYTES = 2**21


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the text column and ``extra_cols``, treating null text as empty."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(columns[0]).to_numpy(), slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)(
        make_valid_utf8(text_or_empty()), *extra_cols
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run of ``values`` as one binary value to avoid per-element overhead in Spark."""
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(offsets.tolist())],
        pa.binary(),
    )


def unpack_runs(
    runs: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_runs`` into values and offsets."""
    values = np.frombuffer(b"".join(runs.to_pylist()), dtype)
    return (
        values,
        sizes_to_offsets(pc.binary_length(runs).to_numpy()) // values.itemsize,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 ``values`` so that each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words or lines, in order. Text i has ``counts[i]`` tokens; ``ids`` indexes ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        encoded = token_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(token_lists).fill_null(0)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            counts.to_numpy().astype(np.int64),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one integer per token, for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, trimmed.type), trimmed)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(word_lists(texts))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.split_pattern(texts, "\n"))
