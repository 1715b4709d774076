"""Repeated byte strings and passages against brute force, and suffix arrays on small strings."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from vaultlens.llm import repeats, suffix_arrays, suffix_trees


@pytest.fixture(params=[repeats.SHARD_UNITS, 300])
def shard_units(request, monkeypatch):
    """The usual size of a shard, and one so small that frequent grams are spread over many."""
    monkeypatch.setattr(repeats, "SHARD_UNITS", request.param)


def test_suffix_array_and_common_prefixes():
    pick = random.Random(3)
    for _ in range(200):
        text = bytes(pick.choices(b"\0ab"[: pick.randint(1, 3)], k=pick.randint(1, 60)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_arrays.suffix_order(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_arrays.common_prefixes(data, order, np.array([len(text)]), 100)
        for a, b in zip(order.tolist(), order[1:].tolist()):
            assert shared[b] == next((n for n in range(len(text)) if a + n >= len(text) or b + n >= len(text) or text[a + n] != text[b + n]), 0)


def test_repeated_bytes(documents, texts, shard_units):
    size = suffix_arrays.LENGTH
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i : i + size] for d in data.values() for i in range(len(d) - size + 1))
    found = {r["doc_id"]: r for r in suffix_arrays.remove_repeated_bytes(documents).collect()}
    assert found.keys() == data.keys()
    for i, d in data.items():
        gone = bytearray(len(d))
        for at in range(len(d) - size + 1):
            if seen[d[at : at + size]] > 1:
                gone[at : at + size] = b"\1" * size
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert bytes(row["kept"]) == bytes(b for b, out in zip(d, gone) if not out)


def test_repeated_passages(documents, texts, shard_units):
    size, seen = suffix_trees.LENGTH, set()
    found = {r["doc_id"]: r for r in suffix_trees.remove_repeated_passages(documents).collect()}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.add(window)
        kept = " ".join(w for w, out in zip(words, gone) if not out)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), sum(gone), kept)


def test_subtrees_of_split_groups(monkeypatch):
    monkeypatch.setattr(suffix_trees, "GROUP_SUFFIXES", 5)
    words = np.random.default_rng(1).integers(0, 2, 400).astype(np.uint64)
    words[200:260] = words[:60]
    starts = np.arange(380)
    number = suffix_trees.equal_windows(words, starts, starts)
    windows = [tuple(words[i : i + 20].tolist()) for i in starts]
    assert len(set(zip(number.tolist(), windows))) == len(set(number.tolist())) == len(set(windows))


def test_empty_table(documents):
    assert suffix_arrays.remove_repeated_bytes(documents.limit(0)).count() == 0
    assert suffix_trees.remove_repeated_passages(documents.limit(0)).count() == 0
