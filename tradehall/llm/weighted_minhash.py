"""Weighted MinHash using improved consistent weighted sampling (Ioffe, ICDM 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity.
"""

from functools import lru_cache

import numpy as np

from tradehall.llm.batches import splitmix64_finalize

# Random variates come from precomputed tables, each indexed by a different 12-bit slice of the element's hash.
_TABLE_BITS = 12
_ELEMENTS_PER_STEP = 1024


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, count: int, seed: int = 0
) -> np.ndarray:
    """Draw ``count`` hashed (element, level) samples from distinct 64-bit hashes with positive ``weights``."""
    columns = np.arange(count)
    min_log_a = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(elements), _ELEMENTS_PER_STEP):
        batch = slice(start, start + _ELEMENTS_PER_STEP)
        r, c, beta = _draw_random_variates(elements[batch], count, seed)
        levels = np.floor(np.log(weights[batch], dtype=np.float32)[:, None] / r + beta)
        log_a = np.log(c) - r * (levels - beta + 1)
        min_rows = log_a.argmin(axis=0)
        batch_samples = elements[batch][min_rows] + splitmix64_finalize(
            levels[min_rows, columns].astype(np.int64).view(np.uint64)
        )
        samples = np.where(log_a[min_rows, columns] < min_log_a, batch_samples, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_rows, columns])
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band, derived from the band's index and all of its samples."""
    positional_hashes = splitmix64_finalize(
        samples + np.arange(len(samples), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def _draw_random_variates(
    elements: np.ndarray, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two Gamma(2, 1) variates (sums of two exponentials) and one uniform variate per element and sample."""
    rows = [
        table[
            (elements >> (_TABLE_BITS * table_index) & (2**_TABLE_BITS - 1)).astype(
                np.intp
            )
        ]
        for table_index, table in enumerate(_build_random_tables(count, seed))
    ]
    return rows[0] + rows[1], rows[2] + rows[3], rows[4]


@lru_cache(maxsize=2)
def _build_random_tables(count: int, seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    shape = (2**_TABLE_BITS, count)
    tables = [*(rng.standard_exponential(shape) for _ in range(4)), rng.random(shape)]
    return [table.astype(np.float32) for table in tables]
