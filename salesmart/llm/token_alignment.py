"""Align the tokens that two tokenizers make of the same texts.

Both token sequences of a text end at byte offsets, and merging the two sorted lists of
ends tells which tokens overlap. The merge is cut by its merge path: a binary search
along each of several equidistant diagonals finds how many ends of either list come
before it, so all pieces take the same work and none needs another's result, however long
the texts are. Pieces return overlaps; a group of tokens that reaches over several
pieces is put together from them. A group ends where both tokenizers end a token.

How many documents hold a pair of linked tokens is counted over the whole table. Tasks
work on batches of texts and number the distinct pairs of each batch. Only those are
shuffled to be counted, and each batch gets the counts of its own pairs back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from salesmart.session import stored

# UTF-8 bytes of text in a batch; a longer text is a batch of its own.
BATCH_BYTES = 4 * 1024 * 1024
# Ends that one piece of the merge path takes in.
PIECE_ENDS = 1 << 18
# How byte-level BPE vocabularies divide a text before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelTokens:
    """A byte-level BPE tokenizer from its JSON file; special tokens are plain text."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)["model"]
        ids = model["vocab"]
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids do not follow the order of merges")
        # Visible Latin-1 characters stand for their own byte, others follow from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
        parts = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if i <= merged[-1]}
        self.parts = [b""] * (max(parts.values()) + 1)
        for part, i in parts.items():
            self.parts[i] = part
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=parts,
                                           special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """A sentence-piece tokenizer from its model file; it puts a blank before a text itself."""

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.parts = [bytes([int(piece[3:5], 16)]) if self._model.IsByte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self._model.IdToPiece, range(len(self._model))))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.int64)


@lru_cache(maxsize=2)
def _tokenizers(byte_level: bytes, pieces: bytes):
    a, b = ByteLevelTokens(byte_level), PieceTokens(pieces)
    sizes = [np.array([len(part) for part in t.parts]) for t in (a, b)]
    # What a token adds to the written groups, within its side of a group and at its end.
    marks = [f"{i}{sign}" for t, signs in ((a, ",|"), (b, ",;")) for sign in signs for i in range(len(t.parts))]
    return a, b, sizes, marks


def path_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> np.ndarray:
    """Where to cut sorted ``a`` and ``b`` so that each piece of their merge has ``piece`` ends.

    Rows (i, j) of the result are the numbers of ends before each cut. Equal ends stay
    in one piece, which may so have one end more.
    """
    diagonal = np.arange(0, len(a) + len(b) + piece, piece).clip(max=len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        further = np.zeros(len(diagonal), bool)
        further[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & further, middle + 1, low), np.where(open_ & ~further, middle, high)
    i, j = low, diagonal - low
    halved = (i > 0) & (j < len(b))
    halved[halved] = a[i[halved] - 1] == b[j[halved]]
    return np.stack([i, j + halved], axis=1)


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, ...]:
    """The overlapping tokens of two sequences with ends ``a`` and ``b``, in order.

    Returns for each overlap the places of both tokens, and its end. Both sequences
    end at the same byte.
    """
    cuts = path_cuts(a, b, piece).tolist()
    found = []
    for (i, j), (i_next, j_next) in zip(cuts, cuts[1:]):
        ends = np.sort(np.concatenate([a[i:i_next], b[j:j_next]]), kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])[:len(ends)]]
        found.append((i + np.searchsorted(a[i:i_next], ends), j + np.searchsorted(b[j:j_next], ends), ends))
    return tuple(np.concatenate(part) for part in zip(*found))


class Alignment:
    """Tokens of several texts, aligned; texts that a tokenizer cannot give back have none."""

    def __init__(self, texts: list[str | None], byte_level: bytes, pieces: bytes):
        a, b, (size_a, size_b), self._marks = _tokenizers(byte_level, pieces)
        none = np.empty(0, np.int64)
        ids_a, ids_b, sizes = [], [], []
        for text in texts:
            raw = b" " + text.encode() if text else b""
            one, two = (a.encode(text), b.encode(text)) if text else (none, none)
            if not all(b"".join(map(t.parts.__getitem__, ids.tolist())) == raw for t, ids in ((a, one), (b, two))):
                one, two, raw = none, none, b""
            ids_a.append(one)
            ids_b.append(two)
            sizes.append(len(raw))
        self.n_a, self.n_b = (np.array([len(ids) for ids in side], np.int64) for side in (ids_a, ids_b))
        self.a, self.b = (np.concatenate([none, *side]) for side in (ids_a, ids_b))
        self._vocabulary = len(a.parts), len(b.parts)
        ends_a, ends_b = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        self.link_a, self.link_b, ends = overlaps(ends_a, ends_b)
        self.ends_a, self.ends_b = ends_a[self.link_a] == ends, ends_b[self.link_b] == ends
        # The links of text t are those from first[t] to first[t + 1].
        self.first = np.searchsorted(ends, np.cumsum([0, *sizes]), "right")
        self._closed = np.append(0, np.cumsum(self.ends_a & self.ends_b))
        self.n_links, self.n_groups = np.diff(self.first), np.diff(self._closed[self.first])

    def pairs(self) -> np.ndarray:
        """Each link's two token ids as one number."""
        return self.a[self.link_a] * self._vocabulary[1] + self.b[self.link_b]

    def groups(self) -> Iterator[str]:
        """The groups of each text, such as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        closed = self._closed[:-1]
        group_a, group_b = closed[self.ends_a], closed[self.ends_b]
        place_a = np.arange(len(self.a)) + np.searchsorted(group_b, group_a, "left")
        place_b = np.arange(len(self.b)) + np.searchsorted(group_a, group_b, "right")
        size_a, size_b = self._vocabulary
        written = np.empty(len(self.a) + len(self.b), np.int64)
        both = self.ends_a & self.ends_b
        written[place_a] = self.a + size_a * both[self.ends_a]
        written[place_b] = 2 * size_a + self.b + size_b * both[self.ends_b]
        begin = 0
        for n in (self.n_a + self.n_b).tolist():
            yield "".join(map(self._marks.__getitem__, written[begin:begin + n].tolist()))[:-1]
            begin += n


_DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"


def _align(models, digest: bool):
    """Rows of documents with their linked pairs, and one row per batch that lists its pairs."""

    def batches_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        begin, held = 0, 0
        for row, size in enumerate(pa.compute.binary_length(batch.column("text")).fill_null(0).to_pylist()):
            if held and held + size > BATCH_BYTES:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        yield batch.slice(begin)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole) if whole.num_rows else ():
                found = Alignment(batch.column("text").to_pylist(), *models.value)
                pair, codes = pd.factorize(found.pairs())
                # Documents follow each other, so their distinct pairs do as well.
                document = np.repeat(np.arange(batch.num_rows), found.n_links)
                times, held = pd.factorize(document * max(1, len(codes)) + pair)
                owner, pair = np.divmod(held, max(1, len(codes)))
                places = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
                times = np.bincount(times, minlength=len(held)) if len(times) else times
                groups = found.groups()
                if digest:
                    groups = (text and hashlib.sha256(text.encode()).hexdigest() for text in groups)
                n = batch.num_rows
                # A batch is named after the first of its rows.
                name = batch.column("row")[0].as_py()
                yield pa.record_batch({
                    "batch": pa.array([name] * n, pa.int64()), "id": batch.column("id"),
                    "n_a": pa.array(found.n_a), "n_b": pa.array(found.n_b), "n_groups": pa.array(found.n_groups),
                    "n_links": pa.array(found.n_links), "groups": pa.array(groups, pa.string()),
                    "pairs": pa.ListArray.from_arrays(places, pa.array(pair.astype(np.int32))),
                    "times": pa.ListArray.from_arrays(places, pa.array(times.astype(np.int32))),
                    "codes": pa.nulls(n, pa.list_(pa.int64())), "documents": pa.nulls(n, pa.list_(pa.int64()))})
                yield pa.record_batch({
                    "batch": pa.array([name], pa.int64()), "id": pa.nulls(1, batch.schema.field("id").type),
                    **{c: pa.nulls(1, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")},
                    "groups": pa.nulls(1, pa.string()), "pairs": pa.nulls(1, pa.list_(pa.int32())),
                    "times": pa.nulls(1, pa.list_(pa.int32())), "codes": pa.array([codes], pa.list_(pa.int64())),
                    "documents": pa.array([np.bincount(pair, minlength=len(codes))], pa.list_(pa.int64()))})

    return align


def _score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the counts of each document's links, with the counts of its batch's pairs."""
    count = np.zeros(len(pairs), np.int64)
    best = np.zeros(len(pairs), np.int64)
    count[pairs["place"].to_numpy()] = pairs["count"].to_numpy()
    best[pairs["place"].to_numpy()] = pairs["best"].to_numpy()
    lists = documents["pairs"].combine_chunks()
    pair, times = lists.flatten().to_numpy(), documents["times"].combine_chunks().flatten().to_numpy()
    borders = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    for name, values in (("n_best", best), ("count_sum", count)):
        sums = np.append(0, np.cumsum(values[pair] * times))
        documents = documents.append_column(name, pa.array(np.diff(sums[borders])))
    return documents.drop_columns(["batch", "pairs", "times"])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text", digest: bool = False) -> DataFrame:
    """Each document with its tokens under two tokenizers, cut into groups that match.

    Tokenizer A is byte-level BPE (``byte_level_file``, JSON) and reads a blank and the
    text; B is a sentence-piece model (``piece_file``) that puts the blank there itself. Two
    tokens are linked when their bytes overlap; a pair of ids counts as often as there are
    documents that hold it linked.

    Returns id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair counts as
    much as any pair of its A id), count_sum (counts of all links) and groups (ids as in
    ``a1,a2|b1;a3|b2,b3``; with ``digest`` its SHA-256, which saves storing it).
    Null and empty texts, and texts that a tokenizer changes, have zeros and ''.
    Every row of ``docs`` counts as a document of its own.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    aligned = stored(rows.mapInArrow(_align(models, digest), (
        f"batch bigint, id {kind}, {_DOCUMENT}, pairs array<int>, times array<int>, "
        "codes array<bigint>, documents array<bigint>")), "aligned-tokens")

    pairs = (aligned.where("codes is not null")
             .select("batch", F.posexplode(F.arrays_zip("codes", "documents")).alias("place", "pair"))
             .select("batch", "place", F.col("pair.codes").alias("code"), F.col("pair.documents").alias("documents")))
    pieces = len(PieceTokens(models.value[1]).parts)
    counts = stored(pairs.groupBy("code").agg(F.sum("documents").alias("count"))
                    .withColumn("a", F.floor(F.col("code") / pieces)), "token-pairs")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scored = counts.join(highest, "a").select("code", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    back = pairs.join(scored, "code").select(F.col("batch").alias("home"), "place", "count", "best")
    documents = aligned.where("codes is null").drop("codes", "documents")
    return (documents.groupBy("batch").cogroup(back.groupBy("home"))
            .applyInArrow(_score, f"id {kind}, {_DOCUMENT}, n_best bigint, count_sum bigint")
            .select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))
