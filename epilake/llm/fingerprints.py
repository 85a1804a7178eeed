"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once. The hash's leading bits choose a bin,
and every bin keeps its least hash. Empty bins borrow from full ones: each
tries bins in an order fixed by its own number until it finds a full one, so
texts borrow alike where their shingles are alike. A fingerprint stores the low
bits of each bin; likeness corrects for bins that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.frames import column

BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Hexadecimal digits, of 4 bits each, that a fingerprint stores per bin.
DIGITS = 2
SHINGLE_WORDS = 5
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _shingle_hashes(text: Column) -> Column:
    """Sorted hashes of a text's shingles. A shorter text is one shingle, a text without words is itself one."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), BETWEEN, " ")), " ")

    def hashes(w):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))), lambda i: F.xxhash64(
            *[F.get(w, i + F.lit(k - 1)) for k in range(SHINGLE_WORDS)]))

    return F.sort_array(_let(words, hashes))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _packed(least: Column) -> Column:
    """The fingerprint from the least hash of each full bin."""
    low = F.lit(16 ** DIGITS - 1).cast("long")

    def cell(b, value):
        return F.shiftleft(b, 4 * DIGITS).bitwiseOR(value.bitwiseAND(low))

    def borrowed(b):
        # The full bin that comes first in an order of bins that depends on b alone.
        return F.array_min(F.transform(least, lambda h: F.xxhash64(b, _bin(h)).bitwiseAND(F.bitwise_not(low))
                                       .bitwiseOR(h.bitwiseAND(low))))

    bins = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    empty = F.array_except(bins, F.transform(least, _bin))
    cells = F.sort_array(F.concat(F.transform(least, lambda h: cell(_bin(h), h)),
                                  F.transform(empty, lambda b: cell(b, borrowed(b)))))
    return F.array_join(F.transform(cells, lambda c: F.lpad(F.lower(F.hex(c.bitwiseAND(low))), DIGITS, "0")), "")


def fingerprint(text: Column) -> Column:
    """A string of ``BINS * DIGITS`` hexadecimal digits. Equal texts have equal ones; null counts as empty."""
    def leasts(hashes):
        # Hashes of one bin are neighbours once sorted, and the first of them is the bin's least.
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    return _let(_let(_shingle_hashes(F.coalesce(text, F.lit(""))), leasts), _packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the shingle sets behind two fingerprints."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS))
                           == F.substr(b, i * DIGITS + 1, F.lit(DIGITS))))
    chance = 16.0 ** -DIGITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def fingerprint_texts(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of its text in column ``name``, which it replaces if there is one."""
    return df.withColumn(name, fingerprint(column(text).cast("string")))
