"""Bitmap encoding for exact sets of cell ids, with 64 consecutive ids per word.

Group by the word index and aggregate the bit mask with ``bit_or``; ``bit_count`` then counts distinct ids.
Ids are assigned at ingestion and are dense, so this needs far fewer rows than one per id.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitmap_word_index() -> Column:
    return shiftright("cell_id", 6).alias("word")


def bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, int(cell_id & 63))")
