"""Functional-dependency discovery: which columns determine which.

``X -> A`` holds when rows that agree on ``X`` agree on ``A``.  Candidate
determinants of one column are tested together in an aggregation with grouping
sets, and then those of two columns that are still open.  Every group computes,
per column, its minimum, maximum and non-NULL count, and a group breaks
``X -> A`` when the minimum differs from the maximum, or, with NULL treated as a
value, when ``A`` is NULL in some rows but not all.  A second, tiny aggregation
folds groups into flags per candidate for both NULL modes, so only those flags
reach the driver.

A dependency that only a few rows break is found from the sizes of the groups
that agree on both columns: all but the largest within each value of ``X`` are
exceptions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.concurrent import run_all

NULLS_IGNORED = "ignored"       # two-column tests ignore NULL dependents
NULLS_EQUAL = "equal"           # NULL is an ordinary value at both levels

# Grouping sets evaluated per aggregation job; bounds the rows Spark's Expand
# operator produces from each input row.  A nine-column table has 9 single
# and 36 pair determinants, so one job covers it.
SETS_PER_JOB = 48
ROWS_PER_TASK = 200_000  # a task keeps a group for nearly every row and grouping set
PART = 16  # one row in so many is enough to rule out most candidates
BROADCAST_ROWS = 500_000  # a table of a number or two a row goes to all tasks up to here

RESULT_SCHEMA = "table_name string, lhs array<string>, rhs string"


def _first_hash(value: Column) -> Column:
    return F.xxhash64(value)


def _second_hash(value: Column) -> Column:
    # the constant comes first, or both hashes would collide together
    return F.xxhash64(F.lit(1), value)


class Encoded:
    """A table whose values are 64-bit numbers, and the numbers that stand for each column.

    Dependency tests only ask whether two values are equal, so any encoding will
    do that keeps them apart.  No text is shuffled, and grouping sets copy a few
    bytes instead of long review text.
    """

    def __init__(self, table: DataFrame, parts: dict[str, list[str]], count: int = 0):
        self.table = table
        self.count = count
        self.nearly_unique: list[str] = []  # columns with few repeated values, looked for in large tables
        self.parts = parts
        self.columns = list(parts)
        self.numbers = [p for own in parts.values() for p in own]

    def part(self, n: int) -> Encoded:
        """About one row in ``n``."""
        return Encoded(self.table.where(F.pmod(F.xxhash64(*self.numbers), F.lit(n)) == 0), self.parts)

    @contextmanager
    def repeated(self, column: str) -> Iterator[Encoded]:
        """The rows whose value of ``column`` stands in other rows too."""
        own = self.parts[column]
        several = (self.table.groupBy(*own).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select(*[F.col(p).alias(f"several_{p}") for p in own]).persist())
        try:
            same = [F.col(p).eqNullSafe(F.col(f"several_{p}")) for p in own]
            yield Encoded(self.table.join(F.broadcast(several) if several.count() <= BROADCAST_ROWS else several, same, "left_semi"), self.parts)
        finally:
            several.unpersist()

    def grouping_id(self, columns: Sequence[str]) -> int:
        """Spark's grouping id of the set of ``columns``: a bit for every number left out."""
        own = {p for c in columns for p in self.parts[c]}
        return sum(1 << (len(self.numbers) - 1 - i) for i, p in enumerate(self.numbers) if p not in own)

    def grouped(self, sets: Sequence[Sequence[str]], *aggregates: Column) -> DataFrame:
        """The table aggregated by each set of columns, with the set's ``_gid``."""
        return self.table.groupingSets([[p for c in own for p in self.parts[c]] for own in sets], *self.numbers).agg(
            F.grouping_id().alias("_gid"), *aggregates)


def encode(df: DataFrame) -> Encoded:
    """Replace every value by its hash; NULL stays NULL.

    The hash of a number or a time is one to one.  For text, one aggregation
    looks for values that share a hash and differ in a second one.  A column
    that has such values is encoded by both hashes, as two numbers.
    """
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    collided = set()
    if text_cols:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.when(F.col(c).isNotNull(), _first_hash(F.col(c))).alias("h"),
                     _second_hash(F.col(c)).alias("other")) for i, c in enumerate(text_cols)])).alias("s"))
        collided = {text_cols[r["i"]] for r in (
            stacked.select("s.*").where(F.col("h").isNotNull())
            .groupBy("i", "h").agg(F.min("other").alias("low"), F.max("other").alias("high"))
            .where(F.col("low") < F.col("high")).select("i").distinct().collect())}

    parts, values = {}, []
    for c in df.columns:
        parts[c] = [names[c]]
        values.append(F.when(F.col(c).isNotNull(), _first_hash(F.col(c))).alias(names[c]))
        if c in collided:
            parts[c].append(f"{names[c]}_2")
            values.append(F.when(F.col(c).isNotNull(), _second_hash(F.col(c))).alias(f"{names[c]}_2"))
    return Encoded(df.select(*values), parts)


def broken_sets(table: Encoded, determinants: Sequence[tuple[str, ...]], dependents: Sequence[str]) -> DataFrame:
    """Per set of determinants, which of ``dependents`` it fails to determine.

    ``_bad<i>`` ignores NULL dependents, ``_badn<i>`` takes NULL as a value.
    Both come from the same minimum, maximum and non-NULL count of each group.
    """
    aggregates = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(dependents):
        aggregates.append(F.count(table.parts[c][0]).alias(f"_cnt{i}"))
        for k, p in enumerate(table.parts[c]):
            aggregates += [F.min(p).alias(f"_min{i}_{k}"), F.max(p).alias(f"_max{i}_{k}")]
    flags = []
    for i, c in enumerate(dependents):
        differs = F.lit(False)
        for k in range(len(table.parts[c])):
            differs = differs | F.coalesce(F.col(f"_min{i}_{k}") != F.col(f"_max{i}_{k}"), F.lit(False))
        mixed = (F.col(f"_cnt{i}") > 0) & (F.col(f"_cnt{i}") < F.col("_n"))
        flags += [F.max(differs).alias(f"_bad{i}"), F.max(differs | mixed).alias(f"_badn{i}")]
    return table.grouped(determinants, *aggregates).groupBy("_gid").agg(*flags)


def _violations(table: Encoded, determinants: Sequence[tuple[str, ...]], dependents: Sequence[str]
                ) -> dict[tuple[str, ...], tuple[set[str], set[str]]]:
    """For each determinant, the columns it fails to determine: with NULL
    dependents ignored, and with NULL as an ordinary value."""
    by_gid = {r["_gid"]: r for r in broken_sets(table, determinants, dependents).collect()}
    out = {}
    for det in determinants:
        r = by_gid.get(table.grouping_id(det))
        if r is None:
            continue  # no rows at all: nothing can be decided
        out[det] = ({c for i, c in enumerate(dependents) if r[f"_bad{i}"] and c not in det},
                    {c for i, c in enumerate(dependents) if r[f"_badn{i}"] and c not in det})
    return out


def prepared(df: DataFrame) -> Encoded:
    """The encoded table, spread over the cluster and kept for the several
    aggregation passes that test its candidates."""
    out = encode(df)
    out.count = df.count()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-out.count // ROWS_PER_TASK))
    if out.table.rdd.getNumPartitions() < tasks:
        out.table = out.table.repartition(tasks)
    out.table = out.table.persist()
    if out.count > ROWS_PER_TASK:
        distinct = out.table.agg(*[F.approx_count_distinct(own[0]).alias(c) for c, own in out.parts.items()]).first()
        out.nearly_unique = [c for c in out.columns if distinct[c] >= 0.8 * out.count]
    return out


def _batched(items: Sequence, size: int):
    for start in range(0, len(items), size):
        yield items[start:start + size]


def _unbroken(table: Encoded, open_: dict[tuple[str, ...], list[str]], nulls: str) -> dict[tuple[str, ...], list[str]]:
    """Which of the columns listed for each determinant it does determine.

    Only rows that agree on a determinant can break it.  So a determinant with a
    nearly unique column is tested on the rows that repeat a value of it.  What
    some rows break is broken: of the others in a large table, a part of the rows
    rules out most candidates, and those that it leaves are tested on all rows.
    """
    open_ = dict(open_)

    def test(rows: Encoded, determinants: Sequence[tuple[str, ...]]) -> None:
        for batch in _batched([det for det in determinants if open_[det]], SETS_PER_JOB):
            dependents = [c for c in table.columns if any(c in open_[det] for det in batch)]
            for det, bad in _violations(rows, batch, dependents).items():
                open_[det] = [a for a in open_[det] if a not in bad[nulls == NULLS_EQUAL]]

    others = list(open_)
    for column in table.nearly_unique:
        own = [det for det in others if column in det and open_[det]]
        others = [det for det in others if column not in det]
        if own:
            with table.repeated(column) as rows:
                test(rows, own)
    if table.count > ROWS_PER_TASK:
        test(table.part(PART), others)
    test(table, others)
    return open_


def _discover(table: Encoded, nulls: str, pairs: bool
              ) -> tuple[dict[str, set[str]], list[tuple[list[str], str]]]:
    """Single-column dependencies and, if asked, minimal two-column ones.

    A pair of columns is tested only if neither column alone determines some
    third one, and only for such columns.
    """
    cols = table.columns
    if not table.count:
        return {}, []  # nothing can be decided
    alone = _unbroken(table, {(c,): [a for a in cols if a != c] for c in cols}, NULLS_EQUAL)
    single = {c: set(found) for (c,), found in alone.items()}
    if not pairs:
        return single, []
    open_ = {(x1, x2): [a for a in cols if a not in (x1, x2) and a not in single[x1] and a not in single[x2]]
             for x1, x2 in combinations(cols, 2)}
    return single, [(list(pair), a) for pair, found in _unbroken(table, open_, nulls).items() for a in found]


def single_column_dependencies(df: DataFrame) -> dict[str, set[str]]:
    """Column -> the set of other columns it determines (NULL is a value)."""
    table = prepared(df)
    try:
        return _discover(table, NULLS_IGNORED, pairs=False)[0]
    finally:
        table.table.unpersist()


def minimal_pair_dependencies(df: DataFrame, nulls: str = NULLS_IGNORED) -> list[tuple[list[str], str]]:
    """Two-column dependencies whose dependent neither column determines alone."""
    table = prepared(df)
    try:
        return _discover(table, nulls, pairs=True)[1]
    finally:
        table.table.unpersist()


def _result(spark: SparkSession, table_name: str, fds: list[tuple[list[str], str]]) -> DataFrame:
    return spark.createDataFrame([(table_name, lhs, rhs) for lhs, rhs in fds], RESULT_SCHEMA)


def fd_single_column(df: DataFrame, table_name: str) -> DataFrame:
    """All dependencies with a one-column determinant, as (table_name, [X], A)."""
    single = single_column_dependencies(df)
    fds = [([x], a) for x in df.columns for a in df.columns if a in single.get(x, set())]
    return _result(df.sparkSession, table_name, fds)


def fd_minimal_pairs(df: DataFrame, table_name: str, nulls: str = NULLS_IGNORED) -> DataFrame:
    """(table_name, [X1, X2], A) for every minimal two-column dependency."""
    return _result(df.sparkSession, table_name, minimal_pair_dependencies(df, nulls))


def fd_violations(df: DataFrame, lhs: Sequence[str], rhs: str, count_name: str) -> DataFrame:
    """Determinant values mapping to more than one distinct non-NULL dependent."""
    return (df.groupBy(*lhs).agg(F.count_distinct(rhs).alias(count_name))
            .where(F.col(count_name) > 1))


def fd_schema_report(tables: Mapping[str, DataFrame], nulls: str = NULLS_IGNORED) -> DataFrame:
    """Level-1 and level-2 dependencies of every table, as one result."""
    def one_table(name: str, df: DataFrame) -> list[tuple]:
        table = prepared(df)
        try:
            single, pairs = _discover(table, nulls, pairs=True)
            found = [(name, [x], a, 1) for x in df.columns for a in df.columns if a in single.get(x, set())]
            return found + [(name, lhs, a, 2) for lhs, a in pairs]
        finally:
            table.table.unpersist()

    results, failures = run_all({name: (lambda n=name, d=df: one_table(n, d)) for name, df in tables.items()})
    if failures:
        raise next(iter(failures.values()))
    spark = next(iter(tables.values())).sparkSession
    rows = [row for name in tables for row in results[name]]
    return spark.createDataFrame(rows, RESULT_SCHEMA + ", level int")


def exceptions(table: Encoded, pairs: Sequence[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """How many rows have to go, at least, for one column to determine another.

    Each pair of columns is counted once and serves both directions.
    """
    place = {table.grouping_id(pair): pair for pair in pairs}
    numbers = F.array(*table.numbers, F.lit(None).cast("long"))  # the last one stands for a second hash that isn't needed
    at = {p: i for i, p in enumerate(table.numbers)}

    def value(side: int, part: int) -> Column:
        """A part of the value of the pair's first or second column."""
        which = {gid: at[own[part]] if part < len(own := table.parts[pair[side]]) else len(at) for gid, pair in place.items()}
        return F.get(numbers, F.create_map(*[F.lit(x) for item in which.items() for x in item])[F.col("_gid")])

    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), value(s, 0).alias("x"), value(s, 1).alias("y")) for s in (0, 1)]))
    kept = (table.grouped(pairs, F.count(F.lit(1)).alias("_n")).select("_gid", "_n", sides.alias("s"))
            .groupBy("_gid", "s.side", "s.x", "s.y").agg(F.max("_n").alias("largest"))
            .groupBy("_gid", "side").agg(F.sum("largest").alias("kept")).collect())
    count = table.table.count()
    return {(place[r["_gid"]][r["side"]], place[r["_gid"]][1 - r["side"]]): count - r["kept"] for r in kept}


def near_dependencies(tables: Mapping[str, DataFrame], most_percent: int = 1) -> DataFrame:
    """One-column dependencies that some rows break, but at most ``most_percent`` of all.

    NULL is an ordinary value.  ``exceptions`` is the smallest number of rows
    whose removal makes the dependency hold.
    """
    def one_table(name: str, df: DataFrame) -> list[tuple]:
        table = prepared(df)
        try:
            count, found = table.table.count(), {}
            for batch in _batched(list(combinations(table.columns, 2)), SETS_PER_JOB):
                found.update(exceptions(table, batch))
            return [(name, [x], a, n, count) for (x, a), n in sorted(found.items()) if 0 < n * 100 <= count * most_percent]
        finally:
            table.table.unpersist()

    results, failures = run_all({name: (lambda n=name, d=df: one_table(n, d)) for name, df in tables.items()})
    if failures:
        raise next(iter(failures.values()))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([row for name in tables for row in results[name]],
                                 RESULT_SCHEMA + ", exceptions bigint, row_count bigint")
