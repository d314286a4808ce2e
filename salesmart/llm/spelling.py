"""Group spelling variants of words with a dictionary of trie-node pairs.

All words form a trie, and all reversed words another. A node of the first stands for
a prefix, a node of the second for a suffix. Numbered nodes turn a word with one
position left out into a pair of integers, and so do the two halves between which
a letter could be inserted. Words that differ in one letter have such a pair in
common, so one join of integers finds exactly the neighbours of every word.

No pair has more words than there are letters, since such words differ in one
letter at one place; so no list grows with the corpus.

All tables here grow with the vocabulary, but Spark takes their size from small compressed
files, so joins ask to be sorted and merged rather than have a side held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from salesmart.session import stored

# ASCII letters and the Latin-1 block from A with grave to y with diaeresis.
LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_COUNT = 5
# How much more frequent a word must be than its variant to be taken for the right form.
RATIO = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: (word, n).

    Words are maximal runs of ``LETTERS`` with at least ``min_letters`` of them; A-Z are
    lower-cased, other letters stay. Words with fewer than ``min_count`` occurrences are
    left out. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    spelled = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return (spelled.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _merged(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` without holding either in memory."""
    return left.join(right.hint("merge"), on, how)


def _numbered(parts: DataFrame) -> DataFrame:
    """The distinct ``part`` strings, each a node of a trie, with a number."""
    return stored(parts.select("part").distinct().withColumn("node", F.monotonically_increasing_id()), "trie-nodes")


def _cut(word: Column, begin: Column) -> Column:
    """The rest of ``word`` from place ``begin``, counted from 0."""
    return F.substring(word, begin + 1, F.length(word))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by one inserted, deleted or replaced letter.

    ``words`` has unique, non-null words in column word. Returns (word, near), each
    pair in both directions and once in each.
    """
    places = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place"))
    # Position ``place`` of a word between what stands before it and what begins there.
    split = places.select("word", "place", F.substring("word", F.lit(1), F.col("place")).alias("before"),
                          _cut(F.col("word"), F.col("place")).alias("rest"))
    prefixes = _numbered(split.select(F.col("before").alias("part")))
    suffixes = _numbered(split.select(F.col("rest").alias("part")))
    begun = _merged(split, prefixes.toDF("before", "prefix"), "before")
    nodes = stored(_merged(begun, suffixes.toDF("rest", "suffix"), "rest")
                   .select("word", "place", "prefix", "suffix"), "trie-pairs")
    after = nodes.select("word", (F.col("place") - 1).alias("place"), F.col("suffix").alias("after"))
    # With its letter at ``place`` left out, a word is the pair (prefix, after).
    skipped = stored(_merged(nodes.select("word", "place", "prefix"), after, ["word", "place"])
                     .select("word", "place", "prefix", F.col("after").alias("suffix")), "trie-skips")

    replaced = (_merged(skipped.alias("a"), skipped.alias("b"), ["prefix", "suffix"]).where("a.word <> b.word")
                .select(F.col("a.word").alias("word"), F.col("b.word").alias("near")))
    # Leaving out any letter of a run of equal ones gives the same word: take the first.
    letter = F.substring("word", F.col("place") + 1, F.lit(1))
    first = skipped.where((F.col("place") == 0) | (letter != F.substring("word", F.col("place"), F.lit(1))))
    longer = (_merged(first.alias("a"), nodes.alias("b"), ["prefix", "suffix"])
              .select(F.col("a.word").alias("word"), F.col("b.word").alias("near")))
    return replaced.union(longer).union(longer.select("near", "word"))


def spelling_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word with the more frequent word that it is probably a variant of.

    ``words`` has unique words and their counts (word, n), as :func:`count_words` gives
    them. The form of a word is its most frequent neighbour (ties: the first in
    code-point order) if that has at least ``ratio`` times its count, else null. Returns
    word, form, root (where following forms ends; the word itself without a form), n,
    n_near (its neighbours) and form_n (count of the form).
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = (_merged(neighbours(words), words.toDF("near", "near_n"), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(_merged(words, near, "word", "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "spelling-forms")

    # Each step doubles how far a word has followed its forms.
    roots = found.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root <> next")
        moved = _merged(roots, further, "root", "left")
        step = stored(moved.select("word", F.coalesce("next", "root").alias("root"),
                                   F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return _merged(found, roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
