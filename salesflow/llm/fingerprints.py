"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every shingle of a text is hashed once. The top bits of the hash choose one of
``BINS`` bins and the smallest hash of each bin stands for it. An empty bin borrows
the value of another: it tries bins in an order of its own until one is filled, so
which bin lends is as good as random and two texts with the same filled bins borrow
alike (optimal densification). Only the low byte of each value is kept, as two
hexadecimal digits; the likeness of two fingerprints is corrected for the bytes
that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.llm.text import let, words

BIN_BITS = 7
BINS = 1 << BIN_BITS
TRIES = 12
EMPTY = "-"


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Hashes of all runs of ``width`` words; of the whole text if it has fewer words."""
    def run(tokens: Column) -> Column:
        rows = tokens
        long_runs = F.transform(F.sequence(F.lit(1), F.size(rows) - (width - 1)), lambda i: F.xxhash64(F.slice(rows, i, width)))
        return F.when(F.size(rows) >= width, long_runs).when(F.size(rows) > 0, F.array(F.xxhash64(rows))).otherwise(
            F.array().cast("array<bigint>"))
    return let(words(text), run)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where a bin is empty."""
    # Sorted, the hashes of a bin follow one another, smallest first.
    firsts = let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))
    # The sort is signed: bins with the top bit set come first.
    return let(firsts, lambda f: let(
        F.transform(f, lambda h: _bin(h)),
        lambda at: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                               lambda b: F.get(f, F.array_position(at, b).cast("int") - 1))))


def _densified(bins: Column) -> Column:
    def lend(filled: Column) -> Column:
        def borrowed(value: Column, b: Column) -> Column:
            tries = [F.get(filled, F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
            # With few bins filled the tries may fail; then the filled bin that comes
            # first in this bin's own random order of all bins.
            order = F.transform(filled, lambda v, j: F.when(v.isNotNull(), F.struct(F.xxhash64(b, j, F.lit(TRIES)).alias("o"), v.alias("v"))))
            return F.coalesce(value, *tries, F.array_min(order)["v"])
        return F.transform(filled, borrowed)
    return let(bins, lend)


def fingerprint(text: Column, width: int = 5) -> Column:
    """The fingerprint of a text: two hexadecimal digits per bin.

    Equal word sequences have equal fingerprints. A null text or one without words
    has the fingerprint ``-``.
    """
    def pack(hashes: Column) -> Column:
        digits = F.transform(_densified(_bins(hashes)), lambda v: F.substring(F.hex(v.bitwiseAND(F.lit(255)) + 256), 2, 2))
        return F.when(F.size(hashes) == 0, F.lit(EMPTY)).otherwise(F.lower(F.array_join(digits, "")))
    return let(shingle_hashes(text, width), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    bytes_a, bytes_b = F.unhex(a), F.unhex(b)
    agreeing = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + F.when(
        F.substring(bytes_a, i, F.lit(1)) == F.substring(bytes_b, i, F.lit(1)), 1).otherwise(0))
    by_chance = 1 / 256
    corrected = (agreeing / BINS - by_chance) / (1 - by_chance)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(a == b, F.lit(1.0))
            .when((a == EMPTY) | (b == EMPTY), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), corrected)))
