"""A keyed permutation of mixed-radix numbers, as a Spark expression.

Uses an alternating Feistel network with SHA-256 as its round function (Black and Rogaway, "Ciphers
with arbitrary finite domains", 2002). Each round shifts alternate digits by a hash of the key and
the unchanged digits, modulo their radix. Rounds are therefore invertible and keep digits in range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In a lambda, Spark recomputes it on each use."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, radices: Column, key: Column, tweak: Column, inverse: bool = False
) -> Column:
    """Bijectively map an array of long `digits`, each below its radix, to another such array.

    Each `key` and `tweak` pair gives an independent permutation. Expects at least two digits.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            digest = sha2(concat_ws(":", seed, index), 256).substr(1, 15)
            shift = conv(digest, 16, 10).cast("long") * (-1 if inverse else 1)
            should_shift = (index + round_no) % 2 == 0
            return when(should_shift, pmod(digit + shift, radices[index])).otherwise(
                digit
            )

        fixed_digits = F.filter(state, lambda _, index: (index + round_no) % 2 == 1)
        hash_inputs = (
            key,
            tweak,
            round_no,
            size(state),
            fixed_digits.cast("array<string>"),
        )
        return let(
            sha2(concat_ws(":", *hash_inputs), 256),
            lambda seed: transform(
                state, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    first_round, last_round = (ROUNDS, 1) if inverse else (1, ROUNDS)
    return aggregate(sequence(lit(first_round), lit(last_round)), digits, apply_round)
