"""Split tables so that each fact is stored once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.concurrent import run_all
from reviewlake.operators.dependencies import single_column_dependencies
from reviewlake.plans.warehouse import Warehouse


def split_columns(columns: Sequence[str], determines: Mapping[str, set[str]]) -> list[list[str]]:
    """Parts of a table whose columns determine all other columns of the part or none.

    The first column that determines only some of the others takes these into a
    part of its own and stays behind in the rest as their reference.
    """
    for x in columns:
        follows = [a for a in columns if a != x and a in determines[x]]
        if 0 < len(follows) < len(columns) - 1:
            return (split_columns([a for a in columns if a == x or a in follows], determines)
                    + split_columns([a for a in columns if a not in follows], determines))
    return [list(columns)]


def normalize_tables(tables: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Write each table as parts of distinct rows, ``normalized/<table>/<n>`` in ``wh``.

    The parts follow the one-column dependencies that hold in the rows, NULL
    being a value.  Joining them on their shared columns gives the distinct rows
    of the table again.  Returns one row per part: its ``columns``, the ``keys``
    among them that determine all others, and its ``row_count``.  A table
    without rows has no parts.
    """
    def one_table(name: str, df: DataFrame) -> list[tuple]:
        determines = single_column_dependencies(df)
        out = []
        for i, part in enumerate(split_columns(df.columns, determines) if determines else []):
            stored = wh.put(f"normalized/{name}/{i}", df.select(*part).distinct())
            keys = [x for x in part if determines[x].issuperset(set(part) - {x})]
            out.append((name, part, keys, stored.agg(F.count(F.lit(1))).first()[0]))
        return out

    results, failures = run_all({name: (lambda n=name, d=df: one_table(n, d)) for name, df in tables.items()})
    if failures:
        raise next(iter(failures.values()))
    return wh.spark.createDataFrame([row for name in tables for row in results[name]],
                                    "table_name string, columns array<string>, keys array<string>, row_count bigint")
