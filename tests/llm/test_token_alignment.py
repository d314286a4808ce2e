"""Token alignment against a walk over single tokens with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm import token_alignment
from salesmart.llm.token_alignment import align_tokens, overlaps, path_cuts

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: several scripts, odd blanks, special tokens as text, very long ones."""
    rng = random.Random(1)
    words = ["unbelievable", "naïve", "Straße", "привет", "日本語", "🙂", "12345", "don't", "\t", "\n\n", "x" * 90]
    out = [None, "", " ", "a", "  two  blanks ", "<|endoftext|> and <s> </s>", "▁", "a\u0000b\r\n", "é́ﬁ", "a", "a"]
    out += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*out, "ab " * 60_000, "x" * 100_000]


def _walk(texts):
    """Per text: tokens, groups and links, token by token."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(i): i for i in visible} | {
        chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in visible)}
    out = []
    for text in texts:
        if not text:
            out.append(([], [], [], []))
            continue
        left = [(i, bytes(byte_of[c] for c in a.id_to_token(i)))
                for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode())
                 for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
        raw = (" " + text).encode()
        if b"".join(p for _, p in left) != raw or b"".join(p for _, p in right) != raw:
            out.append(([], [], [], []))
            continue
        groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, len(left[0][1]), len(right[0][1])
        groups[0][0].append(left[0][0])
        groups[0][1].append(right[0][0])
        while True:
            links.append((left[i][0], right[j][0]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if i == len(left) or j == len(right):
                break
            if step_a and step_b:
                groups.append(([], []))
            if step_a:
                end_a += len(left[i][1])
                groups[-1][0].append(left[i][0])
            if step_b:
                end_b += len(right[j][1])
                groups[-1][1].append(right[j][0])
        out.append((left, right, groups, links))
    return out


@pytest.mark.parametrize("batch, piece", [(token_alignment.BATCH_BYTES, 1 << 18), (500, 7)])
def test_alignment_agrees_with_a_walk_over_tokens(spark, texts, monkeypatch, batch, piece):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", batch)
    walked = _walk(texts)
    counts = Counter(pair for *_, links in walked for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, batch string")
    got = {r.id: r for r in align_tokens(docs, *FILES).collect()}
    assert len(got) == len(texts)
    for i, (left, right, groups, links) in enumerate(walked):
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(left), len(right), len(groups), len(links))
        assert row.count_sum == sum(counts[pair] for pair in links)
        assert row.n_best == sum(counts[pair] == highest[pair[0]] for pair in links)
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    digests = {r.id: r.groups for r in align_tokens(docs, *FILES, digest=True).collect()}
    assert digests == {i: r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for i, r in got.items()}


def test_pieces_of_the_merge_path_are_equal_and_agree():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 3000):
        total = size * 3
        a, b = (np.append(np.sort(rng.choice(total, rng.integers(0, size), replace=False)) + 1, total + 1) for _ in "ab")
        whole = overlaps(a, b, len(a) + len(b))
        for piece in (1, 3, 64):
            cuts = path_cuts(a, b, piece)
            work = np.diff(cuts.sum(axis=1))
            assert cuts[-1].tolist() == [len(a), len(b)] and work.max() <= piece + 1
            assert all((x == y).all() for x, y in zip(overlaps(a, b, piece), whole))


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
