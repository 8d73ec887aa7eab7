"""A keyed permutation of an integer range of any size, built on a Feistel network."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from math import isqrt

ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """Permutes an integer range by shifting values ``step`` positions along a key-derived cycle.

    Unlike plain encryption, a single step has no fixed points. Negating ``step`` gives the inverse.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def move(self, number: int, size: int, tweak: str) -> int:
        """Permute ``number`` within ``range(size)``. Each ``tweak`` selects its own cycle."""
        derived_key = hashlib.sha256(self.key).digest()
        seed = hashlib.blake2b(f"{size:x}:{tweak}".encode(), key=derived_key).digest()
        position = _cycle_walk(number, size, seed, forwards=True)
        return _cycle_walk((position + self.step) % size, size, seed, forwards=False)


def _cycle_walk(number: int, size: int, seed: bytes, forwards: bool) -> int:
    """Apply the Feistel network repeatedly until the result is in ``range(size)``.

    The network's domain size is the smallest perfect square that is at least ``size``.
    """
    modulus = isqrt(size - 1) + 1
    n_bytes = modulus.bit_length() // 8 + 1

    def round_function(round_index: int, half: int) -> int:
        message = seed + bytes([round_index]) + half.to_bytes(n_bytes)
        return int.from_bytes(hashlib.shake_256(message).digest(n_bytes + 8))

    while True:
        left, right = divmod(number, modulus)
        for round_index in range(ROUNDS):
            if forwards:
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            else:
                left, right = (
                    right - round_function(ROUNDS - 1 - round_index, left)
                ) % modulus, left
        number = left * modulus + right
        if number < size:
            return number
