import math
import os
import random
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_corpus_df,
    read_rows,
)
from tests.support import assert_same_rows, create_df_with_columns
from tradehall.llm import packing, queries
from tradehall.llm.bin_packing import best_fit_decreasing, pack_sizes, reduce_instance
from tradehall.llm.corpus import DOCUMENTS
from tradehall.llm.tokens import Encoder

FRAGMENTS = [*" \n\v\u00a0\u0301Σ.,aÉ", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def coders(name: str = queries.TOKENIZER_FILE) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(get_tokenizer_path(name)), Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def compute_reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    """Tokenize each full text and return the document id, index, start offset and token ids of each chunk."""
    chunks = []
    for doc_id, text, *_ in rows:
        ids = [*coders()[0].encode(text or "", add_special_tokens=False).ids, 1]
        chunks += [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    return chunks


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and fits within ``capacity``."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def compute_optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Compute the minimum number of bins using dynamic programming over all subsets."""
    dp = [(0, capacity)]
    for mask in range(1, 2 ** len(sizes)):
        candidates = []
        for i, size in enumerate(sizes):
            if mask >> i & 1:
                num_bins, load = dp[mask ^ 1 << i]
                candidates.append(
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
        dp.append(min(candidates))
    return dp[-1][0]


def test_reduction_preserves_optimal_bin_count():
    rng, fixed_item_counts = random.Random(0), set()
    for _ in range(600):
        min_size = rng.choice([1, 6, 9])
        sizes = [
            rng.randint(min_size, rng.choice([14, 30]))
            for _ in range(rng.randint(0, 9))
        ]
        fixed_bins, remaining_sizes = reduce_instance(sizes, 30)
        assert len(fixed_bins) + compute_optimal_bin_count(
            remaining_sizes, 30
        ) == compute_optimal_bin_count(sizes, 30)
        bins = pack_sizes(sizes, 30)
        assert sorted(size for items in bins for size in items) == sorted(
            sizes
        ) and all(sum(items) <= 30 for items in bins)
        fixed_item_counts.update(map(len, fixed_bins))
    assert fixed_item_counts == {1, 2, 3}


def test_reduction_fixes_dominant_sets_and_best_fit_picks_fullest_bin():
    assert reduce_instance([99, 70, 30, 60, 10, 10, 10, 5], 100) == (
        [[99], [70, 30]],
        [5, 10, 10, 10, 60],
    )
    assert best_fit_decreasing([70, 50, 45, 5], 100) == [[70], [50, 45, 5]]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    tokenizer, encoder = coders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_encoder_matches_tokenizer_on_edge_cases_and_low_code_point_pairs():
    tokenizer, encoder = coders()
    code_point_pairs = " ".join(
        f"{chr(a)}{chr(b)} x{chr(a)}{chr(b)}." for a in range(310) for b in range(310)
    )
    for text in [*EDGE_CASE_TEXTS[1:], code_point_pairs]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    chunks = compute_reference_chunks(read_rows(sample_dir, DOCUMENTS), 4096)
    expected = [
        (*metadata, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in chunks
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_packing_round_trips_edge_case_chunks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    chunks_df = packing.tokenize_and_chunk(
        add_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS)),
        get_tokenizer_path(),
        end_id=1,
        capacity=500,
    )
    packed_df = packing.pack_chunks(chunks_df, 500)
    sequences = packing.build_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df.collect(), 500)
    unpacked_chunks = [
        (doc_id, row.tokens[start:stop])
        for row in sequences
        for doc_id, (start, stop) in zip(row.doc_ids, pairwise([*row.offsets, None]))
    ]
    assert_same_rows(
        unpacked_chunks,
        [
            (chunk[0], chunk[3])
            for chunk in compute_reference_chunks(EDGE_CASE_ROWS, 500)
        ],
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs = create_df_with_columns(spark, "doc_id text", [(3, "a " * 3), (4, "a " * 4)])
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(), end_id=1, capacity=4
    )
    assert_same_rows(chunks_df.drop("ids"), [(3, 0, 0, 4), (4, 0, 0, 4), (4, 1, 4, 1)])
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(chunks_df, 3)
