"""Find the smallest sets of columns that identify a row.

Two rows that agree in some columns prove that every key needs one of the columns in which they
differ. The search keeps the smallest sets that meet all such proofs found so far, and looks for rows
that agree in one of them. If there are none, the set is a key; else their differences are the next
proof. Some rows, held in memory, rule out most sets. The few that are left are tried against the
whole table, and rows that agree in one of them join those in memory, until none do.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from bookprep.operators.schema import quoted
from bookprep.session import new_run_dir

#: Examples of agreeing rows that a set gives at most in one round; more rounds find the rest.
EXAMPLES = 64
#: The search begins with so many rows, which rule out most sets cheaply.
TRIED_ROWS = 100_000
#: Columns serve to deal out rows if no values of theirs hold a larger share, among so many rows.
MOST_ALIKE, SPREAD_ROWS = 0.002, 20_000
#: Keys that a task compares, about.
TASK_KEYS = 1_000_000


def meet_all(sets: Iterable[frozenset], differences: Iterable[frozenset]) -> set[frozenset]:
    """The smallest sets that hold one of ``sets`` and have a member in each of ``differences``."""
    sets = set(sets)
    for difference in differences:
        met = {one for one in sets if one & difference}
        larger = {one | {column} for one in sets - met for column in difference}
        both = met | larger
        sets = met | {one for one in larger if not any(other < one for other in both)}
    return sets


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in rows.columns])


def keys_of(rows: np.ndarray, sets: set[frozenset]) -> set[frozenset]:
    """The smallest sets of columns that hold one of ``sets`` and identify each of a few rows."""
    rows, keys = np.unique(rows, axis=0), set()
    factors = np.random.default_rng(1).integers(0, 2**63, rows.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = rows.view(np.uint64) * factors
    bits = 1 << np.arange(rows.shape[1], dtype=np.int64)
    while sets - keys:
        one = min(sets - keys, key=lambda s: (len(s), sorted(s)))
        key = mixed[:, sorted(one)].sum(axis=1, dtype=np.uint64)
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        if not len(same):
            keys.add(one)
            continue
        differ = np.unique((rows[order[same]] != rows[order[same + 1]]) @ bits).tolist()
        proofs = {frozenset(c for c in range(rows.shape[1]) if mask >> c & 1) for mask in differ}
        sets = meet_all(sets, sorted(proofs, key=lambda proof: (len(proof), sorted(proof))))
    return sets


def _spread(rows: np.ndarray, columns: frozenset) -> bool:
    """Whether no values of the columns hold many of the rows."""
    if not columns:
        return False
    counts = np.unique(rows[:, sorted(columns)], axis=0, return_counts=True)[1]
    return counts.max() <= max(1, len(rows) * MOST_ALIKE)


def sets_with_shared_columns(sets: Iterable[frozenset], some: np.ndarray) -> list[tuple[frozenset, list[frozenset]]]:
    """Groups of sets, each with columns that all its sets hold and that spread the rows well, going
    by some rows. A set that shares no such columns stands alone."""
    groups: list[tuple[frozenset, list[frozenset]]] = []
    some = some[:SPREAD_ROWS]
    for one in sets:
        for n, (shared, members) in enumerate(groups):
            if shared <= one or _spread(some, shared & one):
                groups[n] = (shared & one, [*members, one])
                break
        else:
            groups.append((one, [one]))
    return groups


def _agreeing_rows(rows: DataFrame, shared: frozenset, sets: list[frozenset], count: int) -> pa.Table:
    """Examples of rows that agree in all columns of one of ``sets``, which all hold the ``shared``
    columns. Rows that agree in a set agree in these, so dealing the rows out by them once serves
    all the sets, and the keys of each set stay within a task. A row that no other one shares these
    columns with agrees with none, and is left out before the sets are compared."""
    keys = [F.struct(F.lit(n).alias("n"), F.xxhash64(F.lit(n), *(f"c{c}" for c in sorted(one))).alias("key"),
                     F.hash(F.lit(n), *(f"c{c}" for c in sorted(one))).alias("more")) for n, one in enumerate(sets)]
    needed = [f"c{c}" for c in sorted(frozenset().union(*sets))]
    deal = F.xxhash64(F.lit(0), *(f"c{c}" for c in sorted(shared))).alias("deal")
    dealt = rows.select(*needed, deal).repartition(1 + count * len(sets) // TASK_KEYS, "deal")
    alike = dealt.withColumn("alike", F.count(F.lit(1)).over(Window.partitionBy("deal"))).where("alike > 1")
    groups = alike.select("deal", F.inline(F.array(*keys))).groupBy("deal", "n", "key", "more").count().where("count > 1")
    first = F.min(F.struct("key", "more", "deal")).alias("of")
    found = groups.groupBy("n", F.pmod("more", F.lit(EXAMPLES)).alias("part")).agg(first).select("n", "of.*").collect()
    if not found:
        return rows.limit(0).toArrow()
    # At most EXAMPLES groups for each set, and two rows of each. Only rows dealt out with them can be theirs.
    examples = rows.sparkSession.createDataFrame(found, "n int, key long, more int, deal long")
    near = rows.select("*", deal).join(F.broadcast(examples.select("deal").distinct()), "deal", "left_semi")
    members = near.select(F.inline(F.array(*keys)), F.struct(*rows.columns).alias("row")).join(F.broadcast(examples), ["n", "key", "more"])
    ends = members.groupBy("n", "key", "more").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    return ends.select(F.explode(F.array("a", "b")).alias("row")).select("row.*").toArrow()


def smallest_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Every smallest set of columns that identifies a row, once exact copies are gone: ``table_name``,
    ``key_columns`` in schema order, ``column_count``, and ``has_null``, whether one of them holds NULL.

    NULL agrees with NULL and NaN with NaN. Values are compared by 64-bit hashes, sets of them by
    96 bits. A table with fewer than two different rows has the empty set as its only key.
    """
    names = df.columns
    codes = [F.xxhash64(quoted(c).isNull(), quoted(c)).alias(f"c{i}") for i, c in enumerate(names)]
    path = f"{new_run_dir(df.sparkSession, 'column_sets')}/rows"
    # The rows and the columns with NULLs are counted in the pass that writes; a table without rows gives no counts.
    nulls, different = Observation(), Observation()
    observed = df.observe(nulls, *(F.bool_or(quoted(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)))
    observed.select(*codes).distinct().observe(different, F.count(F.lit(1)).alias("n")).write.parquet(path)
    has_null, count = [nulls.get.get(f"n{i}", False) for i in range(len(names))], different.get.get("n", 0)
    rows = df.sparkSession.read.parquet(path)
    some, sets = np.array(rows.take(TRIED_ROWS), dtype=np.int64).reshape(-1, len(names)), {frozenset()}
    while True:
        sets = keys_of(some, sets)
        groups = sets_with_shared_columns(sorted(sets, key=sorted), some)
        agreeing = np.vstack([_matrix(_agreeing_rows(rows, shared, members, count)) for shared, members in groups])
        if not len(agreeing):
            break
        some = np.vstack([some, agreeing])
    found = [(table_name, [names[c] for c in sorted(one)], len(one), any(has_null[c] for c in one)) for one in sets]
    return df.sparkSession.createDataFrame(found, "table_name string, key_columns array<string>, column_count int, has_null boolean")
