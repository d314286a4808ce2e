"""Groups of near-equal vectors, found with a pivot-permutation index.

Every vector is described by its nearest reference points, in order. Vectors that
point the same way have most of these in common, so each one is entered in the
inverted list of every pair of its nearest points: two vectors that share at least
two of them meet there. A pair that meets in several lists is judged only in the list
of its two lowest common points, by the exact cosine.

A list holds vectors of one label. A long one is dealt over shares, and tasks
compare blocks of two shares each as matrix products. They return how many
partners each vector has and what ties it to its group, never the pairs themselves.
Equal vectors enter the index once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from salesmart.functions.components import connected_components
from salesmart.session import stored

# Reference points are the bits of one 64-bit number, so there are at most 64.
POINTS = 64
# Nearest points that describe a vector. At a cosine of 0.93, 94 % of all pairs of
# 64-component vectors share two of four; at 0.95, 97 %.
NEAREST = 4
# Vectors among which reference points are chosen, whatever the size of the table.
POINT_SAMPLE = 2048
# Rows of a list that one share holds on average.
SHARE_ROWS = 2048
_BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def reference_points(vectors: DataFrame, sample: int = POINT_SAMPLE) -> np.ndarray:
    """Up to ``POINTS`` directions far from each other, out of ``sample`` vectors of the table.

    ``vectors`` has a column vector of usable vectors of one length. The sample is
    taken by checksum, so the same table always gives the same points.
    """
    taken = vectors.select("vector", F.xxhash64("vector").alias("sum")).orderBy("sum").limit(sample).toArrow()
    if not taken.num_rows:
        return np.empty((0, 0))
    rows = _matrix(taken["vector"])
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(POINTS, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def _describe(points: np.ndarray):
    """Enter each vector in the lists of all pairs of its nearest points."""
    first, second = np.triu_indices(min(NEAREST, len(points)), 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = np.argsort(-(_matrix(batch.column("vector")) @ points.T), axis=1, kind="stable")[:, :NEAREST]
            bits = np.bitwise_or.reduce(np.uint64(1) << near.astype(np.uint64), axis=1)
            pair = np.sort(np.stack([near[:, first], near[:, second]]), axis=0)
            lists = (pair[0] * POINTS + pair[1]).astype(np.int32)
            places = np.arange(batch.num_rows + 1, dtype=np.int32) * lists.shape[1]
            yield pa.record_batch(
                [*batch.columns, pa.array(bits.view(np.int64)), pa.ListArray.from_arrays(places, lists.ravel())],
                [*batch.schema.names, "points", "lists"])

    return describe


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole runs of rows with equal ``keys``; rows come sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
        begins_anew = held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
        cut = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        if begins_anew or cut:
            done = held if begins_anew else [*held, batch.slice(0, cut)]
            yield pa.Table.from_batches(done)
            rest = [batch.slice(0, cut)] if begins_anew and cut else []
            if rest:
                yield pa.Table.from_batches(rest)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the lowest row that links (a, b) tie it to."""
    low = np.arange(n)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if np.array_equal(low, before):
            return low


def _compare(threshold: float):
    """Links within each list: per vector its partners and the lowest vector it is tied to."""

    def linked(rows: np.ndarray, bits: np.ndarray, share: np.ndarray, entry: int, across: bool):
        low_point, high_point = divmod(entry, POINTS)
        below = np.uint64((1 << high_point) - 1)
        only = np.uint64(1 << low_point)
        masked = bits & below
        for i in range(0, len(rows), _BLOCK):
            for j in range(i, len(rows), _BLOCK):
                here = (masked[i:i + _BLOCK, None] & masked[None, j:j + _BLOCK]) == only
                if across:
                    here &= share[i:i + _BLOCK, None] != share[None, j:j + _BLOCK]
                if i == j:
                    here = np.triu(here, 1)
                if here.any():
                    a, b = np.nonzero(here & (rows[i:i + _BLOCK] @ rows[j:j + _BLOCK].T >= threshold))
                    yield a + i, b + j

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["label", "entry", "left", "right"]
        for table in _runs(batches, keys):
            label, entry, left, right, share, bits, ids, copies = (
                table[c].to_numpy() for c in (*keys, "share", "points", "id", "copies"))
            rows = _matrix(table["vector"])
            new = np.ones(len(ids), bool)
            new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in (label, entry, left, right)])
            borders = np.append(np.flatnonzero(new), len(ids))
            long = np.flatnonzero(np.diff(borders) > 1)
            found = [(a + begin, b + begin)
                     for begin, end in zip(borders[long].tolist(), borders[long + 1].tolist())
                     for a, b in linked(rows[begin:end], bits[begin:end].view(np.uint64), share[begin:end],
                                        int(entry[begin]), left[begin] != right[begin])]
            if not found:
                continue
            partners = np.zeros(len(ids), np.int64)
            for a, b in found:
                np.add.at(partners, a, copies[b])
                np.add.at(partners, b, copies[a])
            low = _lowest_linked(len(ids), *(np.concatenate(side) for side in zip(*found)))
            kept = np.flatnonzero(partners)
            yield pa.record_batch([pa.array(ids[kept]), pa.array(partners[kept]), pa.array(ids[low[kept]])],
                                  ["id", "partners", "tied"])

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Each vector with its number of near-equal vectors and the group they tie it to.

    Two vectors are linked when their labels are equal and their cosine, in double
    precision, is at least ``threshold``. Links that the index finds are exact; it
    misses a few per cent of those near the threshold (see ``NEAREST``).

    Returns id, n_links (rows linked directly), component_id (the smallest id
    reachable by links, itself included) and kept (true for that smallest id), one
    row for each row of ``vectors`` with an id; ids are unique integers. Rows without
    a label, and vectors that are null, empty, zero or hold null or non-finite
    components, are linked with nothing; so are those of another length than most.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(label_col).alias("label"),
        F.when(F.col(label_col).isNotNull() & usable(F.col(vector_col)), F.col(vector_col)).alias("vector"))
    length = (rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    rows = rows.withColumn("vector", F.when(F.size("vector") == (length.n if length else 0), F.col("vector")))
    # Two checksums of a vector, 96 bits together, stand for it where rows are counted.
    summed = rows.select("id", F.when(F.col("vector").isNotNull(), F.struct(
        "label", F.xxhash64("vector").alias("long"), F.hash("vector").alias("short"))).alias("sum"))
    same = stored(summed.where("sum is not null").groupBy("sum").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "vector-copies")
    distinct = rows.where("vector is not null").join(
        same.select(F.col("first").alias("id"), "copies"), "id")
    points = reference_points(rows.where("vector is not null").select("vector"))
    if not len(points):
        return summed.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                             F.lit(True).alias("kept"))

    kind = distinct.schema["vector"].dataType.simpleString()
    index = stored(distinct.select("id", "label", "copies", "vector").mapInArrow(
        _describe(points), f"id bigint, label bigint, copies bigint, vector {kind}, points bigint, lists array<int>"),
        "vector-index")
    entries = index.withColumn("entry", F.explode("lists")).drop("lists")
    shares = (entries.groupBy("label", "entry").agg(F.ceil(F.count("*") / share_rows).cast("int").alias("shares"))
              .where("shares > 1"))
    own = F.pmod(F.xxhash64("id"), F.col("shares")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    dealt = (entries.join(shares, ["label", "entry"], "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
             .withColumn("share", own).withColumn("other", other)
             .withColumn("left", F.least("share", "other")).withColumn("right", F.greatest("share", "other"))
             .drop("shares", "other"))
    keys = ["label", "entry", "left", "right"]
    links = stored(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _compare(threshold), "id bigint, partners bigint, tied bigint"), "vector-links")

    groups = connected_components(links, "id", "tied")
    partners = links.groupBy("id").agg(F.sum("partners").alias("partners"))
    named = stored(same.join(partners.withColumnRenamed("id", "first"), "first", "left")
                   .join(groups.withColumnRenamed("node", "first"), "first", "left")
                   .select("sum", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "first").alias("component_id")), "vector-groups")
    return (summed.join(named, "sum", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def without_near_copies(vectors: DataFrame, id_col: str = "vec_id", **options) -> DataFrame:
    """The vector with the smallest id of every group, with the columns of ``vectors``.

    Takes the options of :func:`near_vectors`. Rows without an id are kept.
    """
    extra = stored(near_vectors(vectors, id_col, **options).where("not kept").select(F.col("id").alias(id_col)),
                   "vector-extra")
    return vectors.join(extra, id_col, "left_anti").select(*vectors.columns)
