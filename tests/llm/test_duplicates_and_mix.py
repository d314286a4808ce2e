"""Exact copies, near copies, test-set passages and source mixing against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontamination, exact_dedup, ngram_join, source_mix

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, empty, null, very long and very short ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (120, 90, 40, 12, 3, 2, 1)]
    out = [None, "", " \t\n", "É é", "x " * 30_000, *base, *base[:3], *[base[1]] * 40]
    for text in base[:3] * 6:
        parts = text.split()
        for _ in range(rng.randint(1, 4)):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        out.append(" ".join(parts).upper())
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "kept as it is") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _grams(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies_are_the_components_of_all_pairs(docs, texts, width, percent):
    sets = [_grams(t, width) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    if width == 5:
        kept = ngram_join.one_per_group(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(group)


def test_lists_dealt_over_shares_give_the_same_groups(spark, monkeypatch):
    words = [f"w{n}" for n in range(60)]
    rows = [(n, " ".join(words[:50 + n % 3] + [f"x{n}"])) for n in range(200)]
    rows += [(n, " ".join(f"y{n}-{m}" for m in range(20))) for n in range(200, 210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = ngram_join.near_copies(docs).toPandas().sort_values("doc_id", ignore_index=True)
    monkeypatch.setattr(ngram_join, "_long_rank", lambda ranks: 0.0)
    shared = ngram_join.near_copies(docs).toPandas().sort_values("doc_id", ignore_index=True)
    assert shared.equals(whole)
    assert shared["component_id"].tolist() == [0] * 200 + list(range(200, 210))


@pytest.mark.parametrize("bucket_rows", [2, 250])
def test_equal_texts_keep_their_largest_id(docs, texts, bucket_rows):
    found = exact_dedup.mark_copies(docs, carry=("source",), bucket_rows=bucket_rows).select("copy.*").collect()
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(text or "", []).append(i)
    assert {r.id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in same.items() for i in ids}
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(same)


def test_passages_of_test_items_are_found_and_removed(spark, docs, texts):
    rng = random.Random(5)
    item = " ".join(f"q{rng.randrange(99)}" for _ in range(25))
    items = spark.createDataFrame([(1, item), (2, "only three words"), (3, None), (4, ""), (None, "no id here")],
                                  "item_id bigint, text string")
    parts = item.split()
    cases = [("before " + ", ".join(parts[3:15]).upper() + "! after", 12, ["1"]),
             ("Only: three WORDS", 3, ["2"]), (" ".join(parts[:9]), 0, []),
             (f"{item} {item}", 50, ["1"]), ("no id here", 3, []), (None, 0, []), ("", 0, [])]
    rows = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "doc_id bigint, text string")
    for block in (decontamination.BLOCK_BYTES, 40):
        old, decontamination.item_blocks.__defaults__ = decontamination.item_blocks.__defaults__, (block,)
        try:
            found = decontamination.find_test_items(rows, items).select(
                "doc_id", decontamination.words_hit(F.col("overlap.found")).alias("hit"), "overlap.found.item").collect()
        finally:
            decontamination.item_blocks.__defaults__ = old
        assert {r.doc_id: (r.hit, sorted({i for i in r.item if i})) for r in found} == {
            i: (hit, ids) for i, (_, hit, ids) in enumerate(cases)}
    assert {r.doc_id for r in decontamination.without_contaminated(rows, items).collect()} == {2, 5, 6}
    assert decontamination.without_passages(rows, items).where("doc_id = 0").first().text == "before ! after"
    assert decontamination.without_contaminated(docs, items.limit(0)).count() == len(texts)


def test_words_hit_counts_overlapping_stretches_once(spark):
    draw = random.Random(3)
    rows = [(i, [(a := draw.randrange(40), a + draw.randint(1, 12)) for _ in range(i % 7)]) for i in range(60)]
    found = spark.createDataFrame(rows, "id int, found array<struct<start:int,stop:int>>")
    got = {r.id: r.hit for r in found.select("id", decontamination.words_hit(F.col("found")).alias("hit")).collect()}
    assert got == {i: len({w for a, b in stretches for w in range(a, b)}) for i, stretches in rows}


def test_mix_meets_its_targets(spark, docs, texts):
    taken = source_mix.words_taken(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in taken} == sizes
    by_source = {}
    for r in taken:
        assert 0 <= r.taken <= 3 * r.size
        by_source.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.taken
    total = sum(sizes.values())
    assert abs(sum(t for _, t, _ in by_source.values()) - total) < 1e-6 * total
    assert all(t <= 3 * size + 1e-6 and abs(got - t) <= 1 for size, t, got in by_source.values())
    mixed = source_mix.mix_sources(docs)
    assert mixed.agg(F.sum("taken")).first()[0] == sum(r.taken for r in taken)
    finish = [r.finish for r in mixed.collect()]
    assert finish == sorted(finish)
    with_text = source_mix.mix_sources(docs, with_text=True).collect()
    assert [r.finish for r in with_text] == finish
    assert all(r.text == texts[r.doc_id] for r in with_text)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (ngram_join.near_copies(none), exact_dedup.mark_copies(none), source_mix.words_taken(none),
                   decontamination.find_test_items(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0


def test_pages_of_one_template_that_are_not_linked_never_meet(spark, monkeypatch):
    """Made-up pages: an eighth of each is its own, so no two reach a similarity of 0.8."""
    template = " ".join(f"t{n}" for n in range(420))
    rows = [(n, " ".join(f"o{n}-{m}" for m in range(60 + n % 5)) + " " + template) for n in range(3000)]
    rows += [(n, rows[n - 3000][1] + " and one more") for n in range(3000, 3050)]
    formed = []
    plain = ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, *a: formed.append(pairs.count()) or plain(pairs, *a))
    found = {r.doc_id: r.component_id for r in ngram_join.near_copies(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {n: n - 3000 if n >= 3000 else n for n in range(3050)}
    assert sum(formed) < 10 * len(rows)
