"""Text column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def sequence_from_one(stop: Column) -> Column:
    """Return the array 1, 2, ..., ``stop``, or an empty array if ``stop`` is less than 1."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(F.array())


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words. Shorter non-empty input forms one window."""
    num_windows = F.greatest(
        F.size(words) - width + 1, F.least(F.size(words), F.lit(1))
    )
    return F.transform(
        sequence_from_one(num_windows),
        lambda start: F.xxhash64(F.slice(words, start, width)),
    )


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the stringified key modulo ``num_folds`` equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)
