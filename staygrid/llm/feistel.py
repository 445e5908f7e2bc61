"""Format-preserving keyed permutations using a Feistel network and cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True, repr=False)
class FeistelPermutation:
    """Map each value to its successor in a keyed cyclic ordering of the domain; ``step=-1`` gives the inverse.

    There are no fixed points unless the domain has a single value. Each ``tweak`` gives an independent ordering.
    """

    secret: bytes
    step: int = 1

    def _feistel(self, value: int, size: int, tweak: str, rounds: range) -> int:
        """Permute a value within ``range(size)``. Running the rounds in reverse inverts the permutation."""
        half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        num_bytes = half_bits // 8 + 1
        mask = (1 << half_bits) - 1
        key = hashlib.sha3_256(
            hashlib.sha3_256(self.secret).digest() + f"{size:x}/{tweak}".encode()
        ).digest()
        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in rounds:
                digest = hashlib.shake_256(
                    key + bytes([round_idx]) + right.to_bytes(num_bytes)
                ).digest(num_bytes)
                left, right = right, left ^ (int.from_bytes(digest) & mask)
            value = right << half_bits | left
            if value < size:
                return value

    def of_number(self, value: int, size: int, tweak: str) -> int:
        """Apply the permutation to an integer in ``range(size)``."""
        rank = self._feistel(value, size, tweak, range(ROUNDS))
        return self._feistel(
            (rank + self.step) % size, size, tweak, range(ROUNDS)[::-1]
        )

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply the permutation to a sequence, encoded as one mixed-radix integer.

        Each symbol stays within its alphabet. Symbols that belong to no alphabet are left unchanged.
        """
        symbol_alphabets = [
            next((alphabet for alphabet in alphabets if symbol in alphabet), [symbol])
            for symbol in symbols
        ]
        value = 0
        for symbol, alphabet in zip(symbols, symbol_alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, symbol_alphabets)), tweak)
        result = []
        for alphabet in reversed(symbol_alphabets):
            value, digit = divmod(value, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]
