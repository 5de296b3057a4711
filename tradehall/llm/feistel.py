"""Keyed permutations of ranges of any size, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from hashlib import blake2b
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A family of permutations, one per tweak and domain size, derived from a secret ``key`` of 16 to 64 bytes."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def __post_init__(self) -> None:
        if not 16 <= len(self.key) <= blake2b.MAX_KEY_SIZE:
            raise ValueError("the key must have 16 to 64 bytes")

    def inverse(self) -> Permutation:
        return replace(self, backwards=not self.backwards)

    def of_number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(domain_size)``."""
        modulus = isqrt(domain_size - 1) + 1
        keyed_hash = blake2b(f"{tweak}:{domain_size}:".encode(), key=self.key)

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d:%d" % (round_idx, half))
            return int.from_bytes(state.digest())

        # Cycle walking: the network permutes range(modulus**2), so repeat until the result falls within the domain.
        while True:
            left, right = divmod(value, modulus)
            if self.backwards:
                for round_idx in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def of_choices(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols``, one from each of the ``alphabets``, as a single mixed-radix number."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
