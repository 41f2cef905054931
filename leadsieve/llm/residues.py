"""Exact integer matrix multiplication using float32 arithmetic and a residue number system.

A float32 represents integers exactly up to 2 ** 24. Inner products of large components exceed that limit, but their
residues modulo a small prime do not. The matrices are therefore multiplied once per prime, and the results are
combined with the Chinese remainder theorem, using Garner's mixed-radix algorithm. Residues and digits are centred on
zero, which preserves the sign. See Ozaki, Uchino and Imamura, "Ozaki Scheme II" (2025).
"""

import math
from collections.abc import Sequence

import numpy as np

from leadsieve.llm.vector_blocks import INT64_INFO

# Odd primes that fit in one byte, in descending order. Their product covers any inner product of int64 vectors.
PRIMES = tuple(
    number
    for number in range(255, 2, -2)
    if all(number % divisor for divisor in range(3, number, 2))
)

# Maximum number of residue products that can be summed exactly in float32, in any order.
DIMENSIONS_PER_CHUNK = 2**24 // (PRIMES[0] // 2) ** 2


def select_moduli(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent all inner products, as bounded by the largest row norms."""
    max_norms = (
        math.sqrt(np.square(matrix, dtype=np.float64).sum(axis=1).max(initial=0))
        for matrix in (left, right)
    )
    required_range = 2.001 * math.prod(max_norms) + 1
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES))
        if math.prod(PRIMES[:count]) > required_range
    )


def to_residues(matrix: np.ndarray, moduli: Sequence[int]) -> np.ndarray:
    """Return the centred residues of an integer matrix, as one float32 matrix per modulus."""
    return np.stack(
        [_centred_mod(matrix % modulus, modulus) for modulus in moduli]
    ).astype(np.float32)


def exact_inner_products(
    left: np.ndarray, right: np.ndarray, moduli: Sequence[int]
) -> np.ndarray:
    """Compute the inner product of every left row with every right row. Inputs come from :func:`to_residues`.

    Results that overflow are clamped to the int64 range.
    """
    digits = []
    for left_residues, right_residues, modulus in zip(left, right, moduli):
        digit = np.zeros((len(left_residues), len(right_residues)), np.int32)
        for start in range(0, left_residues.shape[1], DIMENSIONS_PER_CHUNK):
            chunk = slice(start, start + DIMENSIONS_PER_CHUNK)
            digit = _centred_mod(
                digit
                + (left_residues[:, chunk] @ right_residues[:, chunk].T).astype(
                    np.int32
                ),
                modulus,
            )
        for previous_digit, radix in zip(digits, moduli):
            digit = _centred_mod(
                (digit - previous_digit) * pow(radix, -1, modulus), modulus
            )
        digits.append(digit)
    products = _from_mixed_radix(digits, moduli, np.int64)
    if math.prod(moduli) <= 2 * INT64_INFO.max:
        return products
    approx = _from_mixed_radix(digits, moduli, np.float64)
    return np.where(
        np.abs(approx - products) < INT64_INFO.max,
        products,
        np.where(approx > 0, INT64_INFO.max, INT64_INFO.min),
    )


def _centred_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    return values - (values + modulus // 2) // modulus * modulus


def _from_mixed_radix(
    digits: Sequence[np.ndarray], moduli: Sequence[int], dtype: type
) -> np.ndarray:
    value = digits[-1].astype(dtype)
    for digit, radix in zip(digits[-2::-1], moduli[-2::-1]):
        value *= radix
        value += digit
    return value
