"""Groups of documents tied by near-equal sets of word n-grams.

Two sets are linked when their Jaccard similarity reaches a threshold. The join is
exact and rests on two relations between sets.

Lists of the index are skipped in blocks, by position and size. N-grams are ordered
from rare to common. Only the first few of a set can be the first that it shares with
a set it is linked to. In one of the two it even stands early enough to allow a partner
of equal size. So blocks in which an n-gram stands late never meet each other, nor do
blocks of sets that differ too much in size: pages of one template that are not linked
are not compared.

Answers are derived from those of a similar set. Each list first compares its
members only with the one that has the fewest rare n-grams, the most typical of the
list. (A long list is dealt over shares, whose most typical members are compared too.) Sets linked to it have its answers: they are one group, and members of one
group are not compared again. Only lists that still hold several groups are joined
with themselves, across groups.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from salesmart.functions.components import connected_components
from salesmart.llm.tokens import NOT_BLANK, words_of
from salesmart.session import stored

# N-grams are counted in this many cells to tell rare from common ones; counts that
# share a cell only make the order less sharp.
CELL_BITS = 22
BLOCK_CELLS = 1 << 14
# What many documents have in common is dealt over this many shares.
SHARES = 32
LONG_LIST = 10_000
# Bits that tell which texts have to be compared; 8 MB, whatever the size of the input.
ID_BITS = 26
PARITY_BITS = 512


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word n-grams of each text.

    A text with fewer words has one n-gram, all of it; one without words has none.
    """
    for words in words_of(texts, NOT_BLANK):
        hashes, _ = words.windows(width)
        short = {}
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            size = end - begin
            if size >= width:
                grams = np.sort(hashes[begin:end - width + 1])
                yield grams[np.append(True, grams[1:] != grams[:-1])]
            elif size:
                if size not in short:
                    short[size] = words.windows(size)[0]
                yield short[size][begin:begin + 1] ^ np.uint64(size)
            else:
                yield hashes[:0]


PROFILE = ["id", "size", "print", "parity", "block", "counts"]


def _profiles(width: int):
    """Per document its set's size and fingerprint; per task the counts of its n-grams."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        waiting, held = [], 0

        def count():
            nonlocal held
            if waiting:
                cells = (np.concatenate(waiting) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
                counts[:] += np.bincount(cells, minlength=len(counts)).astype(np.uint32)
                waiting.clear()
                held = 0

        for batch in batches:
            sizes, prints, parities = [], [], []
            for grams in ngram_sets(batch.column(1), width):
                sizes.append(len(grams))
                prints.append(_fingerprint(grams) if len(grams) else None)
                parities.append(_parity(grams))
                waiting.append(grams)
                held += len(grams)
                if held > 1_000_000:
                    count()
            n = len(sizes)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                   pa.array(parities, pa.list_(pa.int64())), pa.nulls(n, pa.int32()),
                                   pa.nulls(n, pa.binary())], PROFILE)
        count()
        for block, part in enumerate(counts.reshape(-1, BLOCK_CELLS)):
            if part.any():
                yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                       pa.nulls(1, pa.list_(pa.int64())), pa.array([block], pa.int32()),
                                       pa.array([zlib.compress(part.tobytes(), 1)], pa.binary())], PROFILE)

    return profile


def _fingerprint(grams: np.ndarray) -> bytes:
    return np.array([grams.sum(), np.bitwise_xor.reduce(grams * grams)], np.uint64).tobytes()


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` cells, whether it holds an odd number of the n-grams.

    What two sets have in common cancels out, so their parities differ in at most as many
    bits as the sets do in n-grams.
    """
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each block and keep their rough logarithm, a byte a cell."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            part = np.frombuffer(zlib.decompress(packed), np.uint32)
            totals[block] = totals.get(block, 0) + part.astype(np.uint64)
    for block, total in totals.items():
        rank = np.round(4 * np.log2(total.astype(float) + 1)).astype(np.uint8)
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([rank.tobytes()], pa.binary())],
                              ["block", "ranks"])


def _commonness(profiles: DataFrame) -> np.ndarray:
    """How common the n-grams of each cell are; 4 MB, whatever the size of the input."""
    ranks = np.zeros(1 << CELL_BITS, np.uint8)
    blocks = (profiles.where("block is not null").select("block", "counts").repartition("block")
              .mapInArrow(_summed, "block int, ranks binary"))
    for block, part in blocks.collect():
        ranks[block * BLOCK_CELLS:(block + 1) * BLOCK_CELLS] = np.frombuffer(part, np.uint8)
    return ranks


def _long_rank(ranks: np.ndarray) -> float:
    """The rank from which the lists of a cell's n-grams may be too long for one task."""
    return 4 * np.log2(LONG_LIST + 4 * np.mean(2 ** (ranks / 4)))


def _postings(width: int, percent: int, common, long_rank: float):
    """The n-grams by which a set can be found: (gram, share, id, size, place).

    Lists that may be long are dealt over shares from 1 on, all others are share 0.
    Copies of a set are listed once per task; their documents are tied by fingerprint.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, seen = common.value, set()
        for batch in batches:
            rows = []
            for i, grams in zip(batch.column(0).to_pylist(), ngram_sets(batch.column(1), width)):
                mark = _fingerprint(grams)
                if not len(grams) or mark in seen:
                    continue
                seen.add(mark)
                n = len(grams)
                keep = n - -(-percent * n // 100) + 1
                rank = ranks[grams >> np.uint64(64 - CELL_BITS)]
                order = np.argsort(rank, kind="stable")[:keep]
                share = np.where(rank[order] >= long_rank, 1 + zlib.crc32(str(i).encode()) % SHARES, 0)
                rows.append((grams[order].view(np.int64), share, np.full(keep, i), np.full(keep, n), np.arange(keep)))
            if rows:
                gram, shares, ids, sizes, places = (np.concatenate(c) for c in zip(*rows))
                yield pa.record_batch([pa.array(gram), pa.array(shares.astype(np.int32)), pa.array(ids, pa.int64()),
                                       pa.array(sizes.astype(np.int32)), pa.array(places.astype(np.int32))],
                                      ["gram", "share", "id", "size", "place"])

    return post


def _can_link(size_a: Column, place_a: Column, size_b: Column, place_b: Column, percent: int) -> Column:
    """Whether sets whose first common n-gram is at these places can share enough."""
    return _allows(size_a, place_a, size_b, percent) & _allows(size_b, place_b, size_a, percent)


def _allows(size: Column, place: Column, partner: Column, percent: int) -> Column:
    """Whether a set whose first common n-gram is at ``place`` can be linked to one of size ``partner``."""
    return (size - place).cast("bigint") * (100 + percent) >= (size + partner).cast("bigint") * percent


def _among(ids: DataFrame, id_col: str):
    """A test whether an id probably is among ``ids``, by a bitmap of ``2**ID_BITS`` bits."""
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << ID_BITS)) + 1
    parts = (ids.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((1 << ID_BITS) // 8, np.uint8)
    for part, found in parts:
        begin = (part - 1) * len(found)
        bits[begin:begin + len(found)] = np.frombuffer(found, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def held(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda column: held(F.pmod(F.xxhash64(column), F.lit(1 << ID_BITS)))


def _linked(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose sets reach the threshold, by comparing whole sets.

    Pairs whose parities show that they differ in too many n-grams are dropped first. Only texts
    of the others are shuffled: those of side b once, those of side a once more for each pair.
    """
    for side in ("a", "b"):
        marks = profiles.where(_among(pairs, side)(F.col("id"))).select("id", "size", "parity")
        pairs = pairs.join(marks.toDF(side, f"size_{side}", f"parity_{side}"), side)
    apart = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + n)
    pairs = stored(pairs.where(apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
                   .select("a", "b"), "ngram-pairs")

    @F.arrow_udf("boolean")
    def near(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(ngram_sets(left, width), ngram_sets(right, width)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    both = pairs
    for side in ("a", "b"):
        both = both.join(docs.where(_among(pairs, side)(F.col("id"))).toDF(side, f"text_{side}"), side)
    return stored(both.where(near("text_a", "text_b")).select("a", "b"), "ngram-links")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = 5, percent: int = 80) -> DataFrame:
    """Each document with the group it is tied to by links, directly or through others.

    Two documents are linked when the sets of their ``width``-word n-grams have a
    Jaccard similarity of at least ``percent`` hundredths. Words are what stands
    between ASCII blanks, with A-Z lower-cased; a text with fewer words is one
    n-gram. Returns doc_id, n_shingles (size of the set) and component_id, the
    smallest id of the group. Null and empty texts have no n-grams and stand alone.
    Ids are unique integers; rows without an id are left out.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(texts.mapInArrow(
        _profiles(width), "id bigint, size bigint, print binary, parity array<bigint>, block int, counts binary"), "ngram-profiles")
    ranks = _commonness(profiles)
    common = spark.sparkContext.broadcast(ranks)
    documents = profiles.where("id is not null")
    sets = documents.select("id", "size", "print")
    # One set may belong to a third of all documents, so its first id is handed out
    # to several shares of them.
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")
    firsts = (sets.where("size > 0").groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("print", "first", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    named = stored(sets.withColumn("share", share).join(firsts, ["print", "share"], "left")
                   .select("id", "size", F.coalesce("first", "id").alias("first")), "ngram-sets")

    # The lists and their heads come from one shuffle of the postings.
    postings = stored(texts.mapInArrow(_postings(width, percent, common, _long_rank(ranks)),
                                       "gram bigint, share int, id bigint, size int, place int"),
                      "ngram-postings").repartition("gram", "share")
    # Of two linked sets, the n-gram stands early enough in the smaller one to allow a partner
    # of its own size. What no such set can be linked to is of no use in a list.
    size, place = F.col("size"), F.col("place")
    early = _allows(size, place, size, percent)
    heads = (postings.groupBy("gram", "share")
             .agg(F.count("*").alias("n"), F.min(F.struct("place", "id", "size")).alias("head"),
                  F.min(F.when(early, size)).alias("smallest"))
             .where("share > 0 or (n > 1 and smallest is not null)").drop("n"))
    lists = stored(postings.join(heads, ["gram", "share"]).where(
        (F.col("share") > 0) | _allows(size, place, F.col("smallest"), percent)).drop("smallest"), "ngram-lists")
    # The heads of a list's shares are compared with the first of them.
    shared = lists.where("share > 0").select("gram", "head").distinct()
    tops = shared.groupBy("gram").agg(F.min("head").alias("top"))
    near_head = (lists.select("id", "size", "place", "head")
                 .union(shared.join(tops, "gram").select("head.id", "head.size", "head.place", "top")))
    can_link = _can_link(size, place, F.col("head.size"), F.col("head.place"), percent)
    typical = stored(near_head.where(can_link & (F.col("id") != F.col("head.id")))
                     .select(F.col("id").alias("a"), F.col("head.id").alias("b")).distinct(), "ngram-pairs")
    groups = _groups(named, _linked(typical, texts, documents, width, percent))

    several = (lists.join(groups.select("id", "component"), "id"))
    mixed = several.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("gram")
    # A band is a little wider than the sizes of linked sets can differ.
    band = F.floor(F.log(size) / math.log(100.1 / percent))
    rest = stored(several.join(mixed, "gram", "left_semi").select(
        "gram", "share", "id", "size", "place", "component", band.alias("band")), "ngram-mixed")
    # The smaller set looks for partners in its own and the next band.
    smaller = (rest.where(early)
               .withColumn("band", F.explode(F.expr("sequence(band, band + 1)"))).alias("l"))
    every = F.when(F.col("share") > 0, F.sequence(F.lit(1), F.lit(SHARES))).otherwise(F.array(F.lit(0)))
    partner = rest.withColumn("share", F.explode(every)).alias("r")
    across = smaller.join(partner, ["gram", "share", "band"]).where(
        (F.col("l.component") != F.col("r.component")) & (F.col("l.size") <= F.col("r.size"))
        & _can_link(F.col("l.size"), F.col("l.place"), F.col("r.size"), F.col("r.place"), percent))
    compared = typical.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    others = stored(_pairs(across, "l.id", "r.id").join(compared, ["a", "b"], "left_anti"), "ngram-pairs")
    merged = _groups(groups.select("id", "size", F.col("component").alias("first")),
                     _linked(others, texts, documents, width, percent))
    return merged.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("component").alias("component_id"))


def _pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _groups(named: DataFrame, links: DataFrame) -> DataFrame:
    """``named`` (id, size, first) with the smallest ``first`` tied to each id by links."""
    ends = named.select("id", "first")
    ties = (links.join(ends.toDF("a", "left"), "a").join(ends.toDF("b", "right"), "b").select("left", "right"))
    found = connected_components(ties, "left", "right")
    return stored(named.join(found.withColumnRenamed("node", "first"), "first", "left")
                  .select("id", "size", F.coalesce("component", "first").alias("component")), "ngram-groups")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  width: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Keeps the columns of ``docs``. Rows without an id are kept.
    """
    extra = near_copies(docs, id_col, text_col, width, percent).where("doc_id <> component_id")
    extra = stored(extra.select(F.col("doc_id").alias(id_col)), "ngram-extra")
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
