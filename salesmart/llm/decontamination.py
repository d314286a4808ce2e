"""Find and remove passages of test sets in training documents.

The test items are cut into windows of ten words. The hashes of the windows are
sent to every task, which slides the same window over the words of each document,
looks the hashes up and compares the words of every hit. Documents are read once
and never shuffled.

The test items are taken in blocks whose text is at most ``BLOCK_BYTES`` on
average, so what is broadcast stays bounded. With several blocks the documents
pass through one after another, written between passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.llm.tokens import ALNUM, Words, words_of
from salesmart.session import stored

WINDOW = 10
BLOCK_BYTES = 32 * 1024 * 1024
FILTER_BITS = 20
STRETCHES = "array<struct<item:string,start:bigint,stop:bigint>>"
FOUND = f"struct<n_words:bigint,found:{STRETCHES}>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("found", pa.list_(pa.struct(
    [("item", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))])


class ItemWindows:
    """Windows of one block of test items, by window length and sorted hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WINDOW):
        self.ids = [i for i, _ in items]
        self.words: list[list[bytes]] = []
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for words in words_of(pa.array([text for _, text in items], pa.string()), ALNUM):
            for begin, end in zip(words.first, words.first[1:]):
                item = len(self.words)
                self.words.append(words.text(begin, end))
                size = min(width, end - begin)
                if size:
                    hashes = words.windows(size)[0][begin:end - size + 1]
                    found.setdefault(int(size), []).append(
                        (hashes, np.full(len(hashes), item), np.arange(len(hashes))))
        self.tables = {}
        for size, parts in found.items():
            keys, items_at, starts = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.tables[size] = keys[order], items_at[order], starts[order], maybe

    def matches(self, words: Words) -> dict[int, list[dict]]:
        """Stretches of each text covered by windows of an item, for texts with any."""
        runs: dict[tuple[int, int], list[list[int]]] = {}
        for size, (keys, items_at, starts, maybe) in self.tables.items():
            windows, whole = words.windows(size)
            likely = np.flatnonzero(maybe[windows >> np.uint64(64 - FILTER_BITS)] & whole)
            entries = np.searchsorted(keys, windows[likely])
            texts = np.searchsorted(words.first, likely, "right") - 1
            for at, entry, text in zip(likely.tolist(), entries.tolist(), texts.tolist()):
                place = at - int(words.first[text])
                here = None
                while entry < len(keys) and keys[entry] == windows[at]:
                    item, start = int(items_at[entry]), int(starts[entry])
                    here = here or words.text(at, at + size)
                    if self.words[item][start:start + size] == here:
                        parts = runs.setdefault((text, item), [])
                        if parts and place <= parts[-1][1]:
                            parts[-1][1] = place + size
                        else:
                            parts.append([place, place + size])
                    entry += 1
        found: dict[int, list[dict]] = {}
        for (text, item), parts in runs.items():
            found.setdefault(text, []).extend(
                {"item": self.ids[item], "start": a, "stop": b} for a, b in parts)
        return found


def item_blocks(items: DataFrame, id_col: str, text_col: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[ItemWindows]:
    """The test items in blocks of bounded size; null and empty texts have no windows."""
    named = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toDF("i", "t")
    size = named.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).distinct()
        yield ItemWindows([tuple(r) for r in part.collect()])


def _finder(spark: SparkSession, windows: ItemWindows):
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for words in words_of(texts, ALNUM):
            found = shared.value.matches(words)
            rows += [{"n_words": n, "found": found.get(i, [])}
                     for i, n in enumerate(np.diff(words.first).tolist())]
        return pa.array(rows, FOUND_ARROW)

    return find


def find_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``overlap``: its number of words and the stretches found.

    A stretch names the item, its first word and the word after its last, counted
    in words of letters and digits. Items of fewer than ten words count as one
    window. Null and empty documents have no words and no stretches; so has every
    document when there are no items. An item without an id is still found.
    A column of ``docs`` named ``overlap`` is replaced.
    """
    out = docs.withColumn("overlap", F.lit(None).cast(FOUND))
    blocks = 0
    for windows in item_blocks(items, item_id, item_text):
        if blocks:
            out = stored(out, "decontamination")
        blocks += 1
        now = _finder(docs.sparkSession, windows)(F.col(text_col))
        earlier = F.coalesce(F.col("overlap.found"), F.array().cast(STRETCHES))
        out = out.withColumn("_now", now).withColumn("overlap", F.struct(
            F.col("_now.n_words").alias("n_words"),
            (F.concat(earlier, F.col("_now.found")) if blocks > 1 else F.col("_now.found")).alias("found"))
        ).drop("_now")
    if not blocks:
        out = out.withColumn("overlap", _finder(docs.sparkSession, ItemWindows([]))(F.col(text_col)))
    return out


def words_hit(found: Column) -> Column:
    """Number of different words covered by the stretches of ``overlap.found``."""
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reached"))
    return F.aggregate(
        F.array_sort(F.transform(found, lambda s: F.struct(s["start"].cast("bigint").alias("start"),
                                                           s["stop"].cast("bigint").alias("stop")))), start,
        lambda so_far, s: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], so_far["reached"]))).alias("words"),
            F.greatest(so_far["reached"], s["stop"]).alias("reached")),
        lambda done: done["words"])


def _packed(docs: DataFrame, text_col: str) -> DataFrame:
    """Whole documents in one column, so that none of theirs can clash with a new one."""
    return docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"))


def without_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents in which no test item occurs, with the columns of ``docs``."""
    found = find_test_items(_packed(docs, text_col), items)
    return found.where(F.size("overlap.found") == 0).select("document.*")


def without_passages(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents, with the passages of test items cut out of their texts."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_cut(t, f) for t, f in zip(texts.to_pylist(), found.to_pylist())],
                        pa.string())

    found = find_test_items(_packed(docs, text_col), items)
    clean = F.col("document").withField(f"`{text_col}`", cut(F.col("text"), F.col("overlap.found")))
    return found.select(clean.alias("document")).select("document.*")


def _cut(text: str | None, found: list[dict]) -> str | None:
    if not found:
        return text
    words = next(words_of(pa.array([text]), ALNUM))
    keep, at = [], 0
    for stretch in sorted(found, key=lambda s: s["start"]):
        begin, end = int(words.start[stretch["start"]]), int(words.stop[stretch["stop"] - 1])
        keep.append(words.raw[at:max(at, begin)].tobytes())
        at = max(at, end)
    keep.append(words.raw[at:].tobytes())
    return b"".join(keep).decode()
