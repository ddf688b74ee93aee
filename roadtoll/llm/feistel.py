"""A keyed, format-preserving permutation of mixed-radix symbol arrays, implemented as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def permute(
    symbols: Column, radices: Column, secret: Column, undo: bool = False
) -> Column:
    """Apply an alternating Feistel network to `symbols`, or its inverse if `undo` is set, preserving `radices`.

    Even and odd positions form the two halves. Each round adds offsets to one half, element-wise modulo the
    radices, derived from a SHA-256 digest of the secret and the other half. Every round preserves the format,
    so no cycle walking is needed.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        def shift_symbol(digest: Column, symbol: Column, idx: Column) -> Column:
            shift = F.pmod(F.xxhash64(digest, idx), radices[idx]) * (
                (idx + round_no) % 2
            )
            return F.pmod(
                symbol - shift if undo else symbol + shift, radices[idx]
            ).cast("int")

        fixed_half = F.filter(state, lambda _, idx: (idx + round_no) % 2 == 0)
        digest = F.sha2(
            F.concat_ws(
                ":", secret, round_no, radices.cast("string"), fixed_half.cast("string")
            ),
            256,
        )
        return let(
            digest,
            lambda round_digest: F.transform(
                state, lambda symbol, idx: shift_symbol(round_digest, symbol, idx)
            ),
        )

    rounds = F.lit(sorted(range(ROUNDS), reverse=undo))
    return F.aggregate(rounds, symbols.cast("array<int>"), apply_round)
