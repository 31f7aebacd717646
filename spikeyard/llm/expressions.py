"""Column expressions for strings and arrays. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    nvl,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    xxhash64,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of `text` for use as a join key, treating null as empty."""
    return unhex(sha2(or_empty(text), 256))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split `text` on ASCII whitespace, returning an empty array for null."""
    return array_remove(split(or_empty(text), r"\s+"), "")


def window_hashes(words: Column, width: int, allow_partial: bool = False) -> Column:
    """Return a 64-bit hash of each n-gram of `width` words, in text order.

    Shorter arrays produce no hashes, or a single hash if non-empty and `allow_partial` is set.
    """

    def hash_ngrams(tokens: Column) -> Column:
        ngram_count = greatest(size(tokens) - (width - 1), lit(int(allow_partial)))
        return transform(
            F.slice(tokens, 1, ngram_count),
            lambda word, i: xxhash64(
                word, *(get(tokens, i + k) for k in range(1, width))
            ),
        )

    return bind(words, hash_ngrams)


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return an array's inclusive prefix sums, using an O(n log n) Hillis-Steele scan."""

    def apply_scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + nvl(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, apply_scan_step)

    return bind(numbers, scan)
