"""JSON documents from rows, and null removal driven by the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from reviewlake.functions.times import TIME_FORMAT_JSON

# Writer options: every column appears, NULL as JSON null, times with no
# fraction and no zone.
EXPLICIT_NULLS = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT_JSON}
DROP_NULLS = {"ignoreNullFields": "true", "timestampNTZFormat": TIME_FORMAT_JSON}


def row_json(df: DataFrame) -> Column:
    """The whole row as one JSON object with explicit nulls."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXPLICIT_NULLS)


def clean(value: Column, dtype: DataType) -> Column:
    """Null removal at every depth, as a column expression.

    NULL list elements are removed, and a list, map or object that is empty
    after cleaning becomes NULL, so its field disappears when the document is
    written with ``ignoreNullFields``.  Objects inside lists are cleaned too.
    0, '', false and blank strings are values and stay.
    """
    if isinstance(dtype, StructType):
        if not dtype.fields:
            return F.lit(None).cast(dtype)
        fields = [clean(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        cleaned = F.struct(*fields)
        all_null = None
        for f in dtype.fields:
            test = cleaned.getField(f.name).isNull()
            all_null = test if all_null is None else (all_null & test)
        return F.when(value.isNull() | all_null, F.lit(None)).otherwise(cleaned)
    if isinstance(dtype, ArrayType):
        inner = F.transform(value, lambda x: clean(x, dtype.elementType))
        kept = F.filter(inner, lambda x: x.isNotNull())
        return F.when(F.size(kept) > 0, kept)
    if isinstance(dtype, MapType):
        inner = F.transform_values(value, lambda _k, v: clean(v, dtype.valueType))
        kept = F.map_filter(inner, lambda _k, v: v.isNotNull())
        return F.when(F.size(kept) > 0, kept)
    return value


def clean_document(df: DataFrame) -> Column:
    """The row cleaned of nulls and empty containers, as a JSON object."""
    cleaned = [clean(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    return F.to_json(F.struct(*cleaned), DROP_NULLS)
