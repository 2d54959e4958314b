"""JSON-lines documents: export with explicit nulls, typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewlake import storage
from reviewlake.functions.documents import EXPLICIT_NULLS
from reviewlake.functions.times import TIME_FORMAT_JSON


def write_jsonl(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write rows as JSON lines, every column present and NULL as JSON null.

    ``compression`` names a codec such as 'gzip' or 'zstd'; readers detect it
    from the file names.  The folder is committed as a whole (see
    :mod:`reviewlake.storage`).
    """
    spark = df.sparkSession
    staging = storage.staging_path(path)
    writer = (df.write.mode("errorifexists")
              .option("ignoreNullFields", EXPLICIT_NULLS["ignoreNullFields"])
              .option("timestampNTZFormat", TIME_FORMAT_JSON))
    if compression:
        writer = writer.option("compression", compression)
    writer.json(staging)
    storage.commit_staged(spark, staging, path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON-lines folder as a ``value`` column."""
    return spark.read.text(path)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The JSON object on each line of ``lines`` (``value``), typed by ``schema``.

    Fails on a line that is anything but one object: blank, a list or a plain
    value, text after the object, or a second object.  The check is a filter, so
    it also runs when only rows are counted.  Works on streams too.
    """
    line = F.col("value")
    one_object = (F.ltrim(line).startswith("{")
                  & F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False))
                  & F.json_object_keys(F.concat(F.lit('{"d":'), line, F.lit("}"))).isNotNull())
    message = F.concat(F.lit("not one JSON object: "), F.substring(line, 1, 200))
    checked = lines.where(F.when(one_object, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    options = {"mode": "FAILFAST", "timestampNTZFormat": TIME_FORMAT_JSON}
    return checked.select(F.from_json(line, schema, options).alias("d")).select("d.*")


def scan_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with ``schema``: every field as text, then cast.

    Reading fields as text first keeps a value's spelling out of the parser's
    type rules; the cast then types it.  A line that is not one JSON object
    fails the whole read.  Missing keys read as NULL and unknown
    keys are ignored.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = parse_lines(read_lines(spark, path), text_schema)
    casts = []
    for f in schema.fields:
        col = F.col(f.name)
        if f.dataType.typeName() == "timestamp_ntz":
            col = F.to_timestamp_ntz(col, F.lit(TIME_FORMAT_JSON))
        else:
            col = col.cast(f.dataType)
        casts.append(col.alias(f.name))
    return raw.select(*casts)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported documents, nested lists included, with their typed schema."""
    return parse_lines(read_lines(spark, path), schema)
