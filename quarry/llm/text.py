"""What the corpus operators share: ASCII case folding, words, staged tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_folder, stage

# A word is a run of ASCII letters and digits and of any character beyond
# ASCII; only A-Z is folded to lower case.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

# Stands for a null id inside Python steps, where a nullable column of longs
# would turn into floats. It sorts before every other id.
NO_ID = -(1 << 63)


def id_or_lowest(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column), F.lit(NO_ID)).cast("long")


def words(text: Column) -> Column:
    """Lower-cased words of a text, in order; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SEPARATORS + string.ascii_uppercase,
                         " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.array_remove(F.split(spaced, " "), "")


def join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, where null meets null, and ``text_key``; the keys of ``left`` stay."""
    right = right.withColumnsRenamed({"doc_id": "right_id", "text_key": "right_key"})
    same = F.col("doc_id").eqNullSafe(F.col("right_id")) & (F.col("text_key") == F.col("right_key"))
    return left.join(right, same, how).drop("right_id", "right_key")
