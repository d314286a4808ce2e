"""Find equal texts with an extendible-hash index.

Every text has a 64-bit key. A directory maps the leading bits of the keys to
buckets. A bucket with too many rows is split by one more bit, which doubles the
directory, up to a few bits beyond the average; a bucket still too full by then
holds many copies of one text and gets overflow pages instead. One task owns a
bucket's page, chains the rows of equal keys and compares their texts byte by
byte. The index is written to the shared folder, and the winners of overflow pages
are merged from there. Texts are shuffled once, and the copies of one text,
however many, are spread over pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salesmart.session import stored

# Rows that a bucket or page holds before it is split; more in tables so large that
# the directory would outgrow 2**MAX_BITS entries, which every task holds.
BUCKET_ROWS = 250
MAX_BITS = 20
# Bits that the directory may double beyond the average depth.
SPARE_BITS = 4


def bucket_directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """The directory of ``keys`` (column key) and its depth in bits.

    One row per entry in use: cell (the leading bits), bucket (the first cell that
    belongs to it) and pages. It has at most ``2**MAX_BITS`` rows.
    """
    rows = keys.count()
    average = min(MAX_BITS - SPARE_BITS, (rows // bucket_rows).bit_length())
    full = max(bucket_rows, 2 * rows >> average)
    depth = average + SPARE_BITS
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("cell")).agg(F.count("*").alias("rows"))
    bucket = F.col("cell")
    for spare in range(1, SPARE_BITS + 1):
        first = F.shiftleft(F.shiftright("cell", spare), spare)
        cells = cells.withColumn(f"rows_{spare}", F.sum("rows").over(Window.partitionBy(first)))
        bucket = F.when(F.col(f"rows_{spare}") <= full, first).otherwise(bucket)
    entries = cells.select("cell", bucket.alias("bucket"),
                           F.ceil(F.col("rows") / full).alias("pages"))
    return stored(entries, "dedup-directory"), depth


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: tuple[str, ...] = (), bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: ``carry`` columns and what the index says about it.

    Adds a struct column ``copy``: id (of the document), keep_id (the largest id among
    documents of the same text), group_size, kept (true for one row of each group,
    a row with that id) and text_sha256. Texts are equal when their bytes are. A null
    text counts as empty. Null ids rank last; rows that repeat an id count as
    separate copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct(*carry).alias("row") if carry else F.lit(None).alias("row"),
                        F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    entries, depth = bucket_directory(docs.select(F.xxhash64(text).alias("key")), bucket_rows)
    page = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), "pages")
    owned = (keyed.withColumn("cell", F.shiftrightunsigned("key", 64 - depth))
             .join(F.broadcast(entries), "cell").withColumn("page", page)
             .repartition("bucket", "page"))
    chain = Window.partitionBy("bucket", "page", "key", "text")
    first = F.row_number().over(chain.orderBy(F.col("id").desc_nulls_last()))
    index = stored(
        owned.withColumn("place", first)
        .withColumn("keep_id", F.max("id").over(chain))
        .withColumn("copies", F.count("*").over(chain))
        .withColumn("winner", F.when((F.col("place") == 1) & (F.col("pages") > 1), F.col("text")))
        .select("row", "id", "bucket", "page", "key", "place", "keep_id", "copies", "pages", "winner",
                F.sha2("text", 256).alias("text_sha256")), "dedup-index")
    same = Window.partitionBy("bucket", "key", "winner")
    merged = stored(
        index.where("winner is not null").select(
            "bucket", "page", "key", "text_sha256",
            F.max("keep_id").over(same).alias("all_keep_id"),
            F.sum("copies").over(same).alias("all_copies"),
            F.row_number().over(same.orderBy(F.col("keep_id").desc_nulls_last(), "page")).alias("all_place")),
        "dedup-overflow")
    found = index.join(merged, ["bucket", "page", "key", "text_sha256"], "left")
    return found.select(*[F.col("row")[c].alias(c) for c in carry], F.struct(
        "id", F.when(F.col("all_copies").isNull(), F.col("keep_id")).otherwise(F.col("all_keep_id")).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        ((F.col("place") == 1) & (F.coalesce("all_place", F.lit(1)) == 1)).alias("kept"),
        "text_sha256").alias("copy"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every distinct text, with the columns of ``docs``."""
    whole = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return mark_copies(whole, "id", "text", ("document",)).where("copy.kept").select("document.*")
