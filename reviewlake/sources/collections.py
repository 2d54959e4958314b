"""Appending cleaned documents to a document collection through any data source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.documents import clean


def cleaned(documents: DataFrame) -> DataFrame:
    """Documents with nulls, null list elements and empty containers removed,
    kept as typed columns (a removed field is NULL in its column)."""
    return documents.select(*[clean(F.col(f.name), f.dataType).alias(f.name)
                              for f in documents.schema.fields])


def append_to_collection(documents: DataFrame, fmt: str, options: Mapping[str, str] | None = None,
                         path: str | None = None) -> None:
    """Clean ``documents`` and append them with the data source ``fmt``.

    ``fmt`` may be a file format (written with NULL fields left out) or a
    connector that the session has on its class path, configured through
    ``options``.  Appending the same documents twice stores them twice.
    """
    writer = cleaned(documents).write.format(fmt).mode("append").option("ignoreNullFields", "true")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if path is None:
        writer.save()
    else:
        writer.save(path)
