"""Comma-joined lists in the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_pieces(text: Column) -> Column:
    """Split on the comma only, keeping empty pieces; '' and NULL give NULL.

    'A, B' gives ['A', ' B'] and 'A,,B' gives ['A', '', 'B'].  An empty text
    yields no list at all rather than one empty piece.
    """
    return F.split(F.nullif(text, F.lit("")), ",", -1)


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 characters; tabs and other space stay."""
    return F.trim(text)
