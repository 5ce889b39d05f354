"""Integer sets as bitmaps of 64-bit words. An integer's high bits select the word and its low six select the bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import as_column


def word_index(number: Column | str) -> Column:
    """Return the index of the bitmap word that contains `number`."""
    return F.shiftright(as_column(number).cast("bigint"), 6)


def bit_mask(number: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for `number` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int")
    )


def decode_bitmap_word(word_index_col: str, bits_col: str) -> Column:
    """Decode a bitmap word into an array of the integers whose bits are set."""
    candidates = F.sequence(64 * F.col(word_index_col), 64 * F.col(word_index_col) + 63)
    return F.filter(
        candidates, lambda number: F.col(bits_col).bitwiseAND(bit_mask(number)) != 0
    )
