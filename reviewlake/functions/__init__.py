"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from reviewlake.functions.lists import split_pieces, trim_spaces
from reviewlake.functions.times import TIME_FORMAT_JSON, parse_time

__all__ = ["split_pieces", "trim_spaces", "parse_time", "TIME_FORMAT_JSON"]
