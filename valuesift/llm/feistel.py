"""A keyed permutation of symbol sequences, implemented as a Feistel network with Spark built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from valuesift.functions.arrays import let

ROUNDS = 10


def symbol(value: Column, low: Column | int, radix: Column | int) -> Column:
    """Encode a value in ``[low, low + radix)`` as a symbol that ``permute`` keeps in that range."""
    fields = {"digit": value - low, "low": low, "radix": radix}
    return struct(
        *(lit(field).cast("int").alias(name) for name, field in fields.items())
    )


def permute(symbols: Column, secret: Column, tweak: Column) -> Column:
    """Encrypt an array of ``symbol`` structs to integers, bijectively for each secret and tweak.

    The symbols at even and odd indices form the two halves. Each round uses SHA-256 of the secret
    and one half to derive an offset for each symbol of the other half, added modulo its radix.
    Rounds are invertible for any hash, and mixed radices stay in range without cycle walking.
    """

    def join_with_commas(values: Column) -> Column:
        return array_join(values.cast("array<string>"), ",")

    def apply_round(digits: Column, round_no: Column) -> Column:
        def in_fixed_half(index: Column) -> Column:
            return (index + round_no) % 2 == 0

        def shift_digits(round_hash: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                radix = symbols[index]["radix"]
                return (
                    (digit + pmod(xxhash64(round_hash, index), radix)) % radix
                ).cast("int")

            return transform(
                digits,
                lambda d, i: when(in_fixed_half(i), d).otherwise(shift_digit(d, i)),
            )

        fixed_half = join_with_commas(
            F.filter(digits, lambda _, index: in_fixed_half(index))
        )
        message = concat_ws(
            "|", secret, tweak, join_with_commas(symbols["radix"]), round_no, fixed_half
        )
        return let(sha2(message, 256), shift_digits)

    initial_digits = symbols["digit"].cast("array<int>")
    digits = aggregate(sequence(lit(1), lit(ROUNDS)), initial_digits, apply_round)
    return zip_with(digits, symbols["low"], lambda digit, low: digit + low)
