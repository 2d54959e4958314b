"""Strict reading of feed times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted spelling of a feed time: 'YYYY-MM-DD HH:MM:SS'.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# How times are spelled in exported JSON documents: no fraction, no zone.
TIME_FORMAT_JSON = "yyyy-MM-dd'T'HH:mm:ss"


def parse_time(text: Column) -> Column:
    """Text to a zone-less timestamp, or NULL when it is not a real calendar second.

    The pattern rejects every other spelling that a cast would accept (a bare
    date, a 'T' separator, one-digit fields, padding); the cast then rejects
    month 13, 30 February or hour 25.  A zone-less timestamp is never shifted
    by the session time zone.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
