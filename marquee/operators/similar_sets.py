"""Pairs of sets that overlap by a given share, without ever storing a candidate pair.

The sets are cut into groups of bounded size, in order of set size. Every two
groups that can hold a similar pair are one piece of work, which gets both
groups' sets whole. So what is moved depends on the sets and the number of
groups, however many sets share a member.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors need only PySpark, pyarrow and numpy: the functions below travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_MEMBERS = 1 << 24  # members of all sets in a group
LONGEST_LIST = 1 << 20  # larger sets are sent as several lists
MOST_MET = 1 << 22  # shared members counted at once
PAIR = "small long, large long, n_small long, n_large long, shared long"


def _places(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of several ranges, one after another."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def _counts(values: np.ndarray, start: np.ndarray, length: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below ``limit``, in several ranges of ``values``, and how often each occurs."""
    total = np.cumsum(length)
    if total[-1] < limit:
        return np.unique(values[_places(start, length)], return_counts=True)
    cuts = [0, *(np.flatnonzero(np.diff(total // MOST_MET)) + 1), len(length)]
    counts = sum(np.bincount(values[_places(start[a:b], length[a:b])], minlength=limit) for a, b in zip(cuts, cuts[1:]))
    found = np.flatnonzero(counts)
    return found, counts[found]


def _similar(percent: int):
    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("group", "n", "name", "part")])
        group, n, name = (table[c].to_numpy() for c in ("group", "n", "name"))
        members = table["members"].combine_chunks().flatten().to_numpy()
        is_first = np.append(True, name[1:] != name[:-1])
        group, n, name = group[is_first], n[is_first], name[is_first]
        first = np.concatenate([[0], np.cumsum(n)])
        # Similar sets share a member even without this many of the most common ones in each.
        left_out = np.maximum(-(-percent * n // 100) - 1, 0)
        opening = n - left_out
        large = int(np.searchsorted(group, group[-1]))  # the first set of the group with the larger ones
        small = large or len(n)

        # For every member, the smaller sets that have it in their opening.
        held = members[_places(first[:small], opening[:small])].astype(np.int64)
        holders = np.sort(held << 32 | np.repeat(np.arange(small), opening[:small]))
        holders = (holders & 0xFFFFFFFF).astype(np.int32)
        at = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=int(members.max()) + 1))])
        least, here = percent * n // (100 + percent), np.zeros(len(at), np.uint8)
        found = []
        for x in range(large, len(n)):
            asked = members[first[x] : first[x] + opening[x]]
            who, met = _counts(holders, at[asked], at[asked + 1] - at[asked], small)
            able = (met + left_out[x] >= least[who] + least[x]) & (100 * n[who] >= percent * n[x]) & (who < x)
            near = who[able]
            if not len(near):
                continue
            whole = members[first[x] : first[x + 1]]
            here[whole] = 1
            shared = np.add.reduceat(here[members[_places(first[near], n[near])]], np.cumsum(n[near]) - n[near], dtype=np.int64)
            here[whole] = 0
            good = 100 * shared >= percent * (n[near] + n[x] - shared)
            near = near[good]
            found.append((name[near], np.full(len(near), name[x]), n[near], np.full(len(near), n[x]), shared[good]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 5
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["small", "large", "n_small", "n_large", "shared"])

    return match


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with ``100 * shared >= percent * either``: small, large, n_small, n_large, shared.

    ``sets`` is (name, n, part, members): a set's name and size, and its members
    as ascending numbers, large sets in several parts. Members are numbered from
    0, rare ones first; ``percent`` is above 0. It is read more than once.
    """
    parallel = sets.sparkSession.sparkContext.defaultParallelism
    groups = int(np.ceil(np.sqrt(8 * parallel)))  # gives every core several pairs of groups
    # There are far fewer different sizes than sets, so one task can place them.
    sizes = sets.groupBy("n").agg(F.sum(F.size("members")).alias("total"))
    start, limit = F.sum("total").over(Window.orderBy("n")) - F.col("total"), F.ceil(F.sum("total").over(Window.partitionBy()) / groups)
    sizes = sizes.select("n", "total", start.alias("start"), F.least(limit, F.lit(MOST_MEMBERS)).alias("limit"))
    within = F.pmod(F.xxhash64("name"), F.lit(1 << 20)) / (1 << 20)
    placed = sets.join(F.broadcast(sizes), "n").select(F.floor((F.col("start") + within * F.col("total")) / F.col("limit")).cast("int").alias("group"), "name", "n", "part", "members")
    bounds = placed.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    side = lambda s: bounds.select(*[F.col(c).alias(f"{c}_{s}") for c in bounds.columns])
    meeting = side("a").join(side("b"), (F.col("group_a") <= F.col("group_b")) & (100 * F.col("most_a") >= percent * F.col("least_b")))
    piece = (F.col("group_b") * (F.col("group_b") + 1) / 2 + F.col("group_a")).cast("int")
    pieces = meeting.select(piece.alias("piece"), F.explode(F.array_distinct(F.array("group_a", "group_b"))).alias("group"))
    # Pieces are few and heavy: with many partitions, hardly any two of them share a task.
    return placed.join(F.broadcast(pieces), "group").repartition(8 * groups * groups, "piece").groupBy("piece").applyInArrow(_similar(percent), PAIR)
