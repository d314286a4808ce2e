"""Which sets of columns identify a row of a table.

Two different rows that agree in some columns prove that none of these columns'
subsets is a key. The search looks for such pairs: every pass tests many column
sets at once, and a pair found for one set also rules out all others that lie
within the columns in which it agrees. What no pair rules out is a key.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.session import stored

KEY_SCHEMA = "table_name string, key_columns string, column_count int, has_nulls boolean"
# Column sets tested in one pass over the table.
SETS_PER_PASS = 200
# A set is first tested on one in so many groups of equal values, which rules out most
# sets at a fraction of the shuffle; only the others are tested on all groups.
GROUP_SHARES = (64, 1)
# Before that, sets are tested on about so many rows of a larger table: two of them that agree
# rule a set out just as well, at a cost that does not grow with the table.
FEW_ROWS = 100_000
# And before that on one in so many of these rows, without a pass over any table.
FIRST_SHARE = 100

ColumnSet = tuple[int, ...]


def _fingerprints(table: DataFrame) -> DataFrame:
    """Two hashes of every value, and one of the whole row; a null equals a null only."""
    def hashes(seed: int):
        return F.array(*[F.xxhash64(F.lit(seed), c, c.isNull()) for c in map(table.__getitem__, table.columns)])
    return (table.select(hashes(1).alias("first"), hashes(2).alias("second"))
            .withColumn("row", F.xxhash64("first", "second")))


def _matrix(hashes: pa.ListArray, rows: int) -> np.ndarray:
    return hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(rows, -1)


def _pairs(prints: DataFrame, sets: list[ColumnSet], share: int) -> DataFrame:
    """For each of ``sets`` that two different rows agree in, the hashes of two such rows."""
    factors = np.random.default_rng(5).integers(1, 2 ** 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = (_matrix(batch.column(i), batch.num_rows) for i in (0, 1))
            rows = batch.column(2).to_numpy()
            for number, columns in enumerate(sets):
                one, two = (sum(m[:, c] * f for c, f in zip(columns, factors)) for m in (first, second))
                taken = (one >> np.uint64(40)) % np.uint64(share) == 0
                yield pa.record_batch([pa.array(np.full(taken.sum(), number, np.int32)), pa.array(one[taken].view(np.int64)),
                                       pa.array(two[taken].view(np.int64)), pa.array(rows[taken])],
                                      ["number", "one", "two", "row"])

    return (prints.mapInArrow(values, "number int, one bigint, two bigint, row bigint")
            .groupBy("number", "one", "two").agg(F.min("row").alias("low"), F.max("row").alias("high"))
            .where("low <> high").groupBy("number").agg(F.min("low").alias("low"), F.min_by("high", "low").alias("high")))


def _agreements(prints: DataFrame, sets: list[ColumnSet], share: int) -> np.ndarray:
    """One row for each pair found for ``sets``: the columns in which its two rows agree."""
    pairs = [(r.low, r.high) for r in _pairs(prints, sets, share).collect()]
    if not pairs:
        return np.zeros((0, 0), bool)
    # At most two rows for each set of this pass.
    wanted = prints.sparkSession.createDataFrame([(row,) for row in {r for pair in pairs for r in pair}], "row bigint")
    found = {r.row: np.array(r.first + r.second) for r in
             prints.join(F.broadcast(wanted), "row").groupBy("row")
             .agg(F.first("first").alias("first"), F.first("second").alias("second")).select(
                 "row", "first", "second").collect()}
    same = np.stack([found[low] == found[high] for low, high in pairs])
    columns = same.shape[1] // 2
    return same[:, :columns] & same[:, columns:]


def _open(sets: list[ColumnSet], agreements: np.ndarray) -> list[ColumnSet]:
    """The ``sets`` that no pair of rows agrees in."""
    return [s for s in sets if not len(agreements) or not agreements[:, s].all(axis=1).any()]


def _few(prints: DataFrame, rows: int) -> DataFrame | None:
    """About ``FEW_ROWS`` of the different rows, or None if the table has hardly more than its ``rows``."""
    share = rows // FEW_ROWS
    return stored(prints.where(F.pmod("row", F.lit(share)) == 0), "table-keys-few") if share > 1 else None


def _first_rows(prints: DataFrame) -> list[tuple[int, ...]]:
    """For each column, the values of the first different rows, numbered."""
    found = {r.row: r.first + r.second for r in prints.limit(FEW_ROWS // FIRST_SHARE).collect()}
    if not found:
        return []
    hashes = np.array([*found.values()]).reshape(len(found), 2, -1)
    return [tuple(np.unique(hashes[:, :, c], axis=0, return_inverse=True)[1].ravel().tolist())
            for c in range(hashes.shape[2])]


def _differ(sets: list[ColumnSet], values: list[tuple[int, ...]]) -> list[ColumnSet]:
    """The ``sets`` that no two rows of ``values`` agree in."""
    return [s for s in sets if len(set(zip(*(values[c] for c in s)))) == len(values[0])] if values else sets


def minimal_keys(table: DataFrame, width: int = 3) -> list[tuple[str, ...]]:
    """All sets of at most ``width`` columns that identify a row and contain no smaller such set.

    Equal rows count as one, and nulls equal each other. With fewer than two different
    rows every column is a key. What reaches the driver grows with the number of column
    sets, never with the rows. Columns must have a type that can be hashed (no maps).
    """
    counted = Observation()
    prints = stored(_fingerprints(table).observe(counted, F.count("*").alias("rows")), "table-keys")
    rows = counted.get["rows"]
    few = _few(prints, rows)
    first = _first_rows(prints if few is None else few)
    # The first rows of a small table are all that it has.
    tests = [] if rows <= FEW_ROWS // FIRST_SHARE else (
        [(few, 1)] * (few is not None) + [(prints, share) for share in GROUP_SHARES])
    known = np.zeros((0, len(table.columns)), bool)
    keys: list[ColumnSet] = []
    for size in range(1, width + 1):
        smaller = set(keys)
        left = _open([s for s in combinations(range(len(table.columns)), size)
                      if not any(part in smaller for n in range(1, size) for part in combinations(s, n))], known)
        left = _differ(left, first)
        # In mixed order, the pairs of each pass rule out sets of all kinds.
        random.Random(size).shuffle(left)
        for tested_rows, share in tests:
            waiting, left = left, []
            while waiting:
                tested, waiting = waiting[:SETS_PER_PASS], waiting[SETS_PER_PASS:]
                found = _agreements(tested_rows, tested, share)
                if len(found):
                    known = np.unique(np.concatenate([known, found]), axis=0)
                left = _open(left + tested, found)
                waiting = _open(waiting, found)
        keys += left
    return [tuple(table.columns[c] for c in key) for key in sorted(keys)]


def table_keys(tables: dict[str, DataFrame], width: int = 3) -> DataFrame:
    """The minimal keys of each table, and whether nulls rule one out as a primary key.

    Returns table_name, key_columns (in the table's order, joined by commas),
    column_count and has_nulls.
    """
    rows = []
    for name, table in tables.items():
        keys = minimal_keys(table, width)
        if not keys:
            continue
        # Only the columns of keys are read again.
        nulls = table.agg(*[F.coalesce(F.bool_or(table[c].isNull()), F.lit(False)).alias(c)
                            for c in sorted({c for key in keys for c in key})]).first()
        rows += [(name, ",".join(key), len(key), any(nulls[c] for c in key)) for key in keys]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, KEY_SCHEMA)
