"""Mix sources to target weights by weighted fair queueing.

Each source hands out its documents in a shuffled order, over and over. A document
begins and finishes at a virtual time: the words its source has handed out before
and after it, divided by the source's target. Sorting by finish time interleaves
the sources in proportion to their targets, and cutting at virtual time 1 leaves
each source at its target and the whole mix at its budget.

The running sums are taken in two levels, over slices of a source's shuffled
documents and then within each slice, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesmart.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# Times that a source may be read from start to end.
MAX_PASSES = 3
# Documents that a slice of the running sum holds on average.
SLICE_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Target of each source of ``sizes`` (source, source_size), summing to all sizes.

    Sources in code-point order, null last, weigh ``weights``, repeating. A target
    is the source's share by weight, but at most ``MAX_PASSES`` times its size;
    what is above goes to the others by weight until none is above. One row per
    source, so the windows here see as many rows as there are sources.

    With sources ordered by how soon they reach their limit, the shares settle at
    the first source whose limit is above what the rest would get by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    repeat = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(
        repeat, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    limit = F.col("source_size") * MAX_PASSES
    soon = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filled = (weighed
              .withColumn("limit", limit.cast("double"))
              .withColumn("limits_before", F.coalesce(F.sum("limit").over(
                  soon.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weights_from", F.sum("weight").over(
                  soon.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("total", F.sum("source_size").over(every))
              .withColumn("rate", (F.col("total") - F.col("limits_before")) / F.col("weights_from")))
    free = F.col("limit") > F.col("rate") * F.col("weight")
    settled = filled.withColumn("settled", F.min(F.when(free, F.struct(
        F.col("limits_before").alias("before"), F.col("rate").alias("rate")))).over(every))
    share = F.coalesce(F.col("settled.rate") * F.col("weight"), F.col("limit"))
    return settled.select("source", "source_size", F.least("limit", share).alias("target"))


def schedule(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3),
             seed: int = 17, with_text: bool = False) -> DataFrame:
    """Each document with its place in its source's shuffled order.

    Returns doc_id, source, size, source_size, target and begin: the words that the
    source hands out before the document in its first pass; ``with_text`` adds text. The order depends on
    ids, sizes and ``seed`` alone, so reruns agree. Repeated rows are separate
    documents; equal ones are interchangeable. A null source is a source.

    With texts, ``docs`` is read twice and must give the same rows each time, so that
    no second copy of the texts needs to be stored.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                           word_count(F.col(text_col)).alias("size"), F.col(text_col).alias("text"))
    sized = stored(measured.drop("text"), "mix-sizes")
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                               F.count("*").alias("docs")), "mix-sources")
    targets = source_targets(sizes.select("source", "source_size"), weights)
    plan = stored(targets.join(sizes.select(F.col("source").alias("_s"), "docs"),
                               F.expr("source <=> _s")).drop("_s"), "mix-plan")
    slices = F.ceil(F.col("docs") / SLICE_ROWS)

    # Slices cut the shuffled order of a source into stretches of equal width.
    def dealt(rows: DataFrame) -> DataFrame:
        return (rows.withColumnRenamed("source", "_s").join(plan, F.expr("_s <=> source")).drop("_s")
                .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
                .withColumn("slice", F.floor(F.shiftrightunsigned("place", 32) * slices / F.lit(2.0 ** 32))))

    starts = stored(dealt(sized).groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).select(
        F.col("source").alias("_s"), F.col("slice").alias("_slice"),
        (F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
         - F.col("slice_size")).alias("slice_start")), "mix-slices")
    inside = (Window.partitionBy("source", "slice")
              .orderBy(F.shiftrightunsigned("place", 1), "place", "doc_id", "size", *["text"] * with_text)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (dealt(measured if with_text else sized).withColumn("stop", F.sum("size").over(inside))
            .join(starts, F.expr("source <=> _s and slice = _slice"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("slice_start") + F.col("stop") - F.col("size")).alias("begin"), *["text"] * with_text))


def _taken(begin: Column) -> Column:
    """Words that the mix takes of a document that its source hands out at ``begin``."""
    return F.greatest(F.lit(0).cast("bigint"),
                      F.least(F.col("size"), F.round("target").cast("bigint") - begin))


def _mixed(scheduled: DataFrame) -> DataFrame:
    """Rows of :func:`schedule` as the mix hands them out: every pass in the order of finish times."""
    begin = F.col("begin") + F.col("pass") * F.col("source_size")
    return (scheduled.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
            .withColumn("taken", _taken(begin)).where("taken > 0")
            .withColumn("finish", (begin + F.col("size")) / F.col("target"))
            .drop("begin").orderBy("finish", "doc_id", "pass"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix: one row per document and pass that it takes, in the order of the mix.

    Takes the options of :func:`schedule` and adds to its columns pass, taken
    (words of the document that this pass takes; only the last document of a source
    can be cut) and finish (virtual finish time). Documents without words are in
    no mix.
    """
    return _mixed(schedule(docs, **options))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Every document with the words that all passes of the mix take of it.

    The mix is written in its order first, and what it hands out is then summed up.
    """
    scheduled = stored(schedule(docs, **options).withColumn("row", F.monotonically_increasing_id()), "mix-schedule")
    mix = stored(_mixed(scheduled), "mix")
    handed_out = mix.groupBy("row").agg(F.sum("taken").alias("taken"))
    return (scheduled.join(handed_out, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
