"""Vector codes, toxicity scores and the draw towards a target. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from vaultlens.llm import queries, resampling, toxicity, vector_codes


def codes_by_full_scans(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Lloyd's algorithm that compares every part with every entry in every round."""
    split = vectors.reshape(len(vectors), parts, -1)
    books = split[:entries].copy()
    for step in range(rounds + 1):
        far = ((split[:, None] - books[None]) ** 2).sum(3)
        code = far.argmin(1)
        for p in range(parts if step < rounds else 0):
            for e in range(len(books)):
                if (code[:, p] == e).any():
                    books[e, p] = split[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return code.tolist(), far.min(1).sum(1).tolist(), books.transpose(1, 0, 2).tolist()


@pytest.mark.parametrize("spread", [3, 300, 1 << 25])
def test_vector_codes(spark, spread):
    """Few distinct values give many ties, large ones need 64-bit distances."""
    numbers = np.random.default_rng(spread).integers(-spread, spread, (150, 8))
    numbers[20:40] = numbers[7]
    rows = [(i, (v / 4).tolist(), i % 2 or None) for i, v in enumerate(numbers)]
    rows += [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [math.nan] * 8, 1), (903, [math.inf] * 8, None)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector long").repartition(3)
    coded, books = vector_codes.compress(table, label_column="vector", parts=2, entries=12, rounds=4, scale=4)
    found = vector_codes.with_group_error(coded, "vector").orderBy("vec_id").collect()
    code, error, expected = codes_by_full_scans(numbers, 2, 12, 4)
    assert books.tolist() == expected
    assert [(r["vec_id"], r["codes"], r["error"]) for r in found] == list(zip(range(150), code, error))
    assert {r["vector"]: r["label_error"] for r in found} == {None: sum(error[::2]), 1: sum(error[1::2])}


def test_odd_vectors(spark):
    table = spark.createDataFrame([(2, [1.5, -0.1, 3.0]), (1, [0.0]), (None, []), (2, [1.5, -0.1, 3.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(table, parts=2, scale=1)
    assert books.tolist() == [[[0, 0], [1, -1], [1, -1], [0, 0]], [[0, 0], [3, 0], [3, 0], [0, 0]]]
    assert sorted((r["codes"], r["error"]) for r in coded.collect()) == [([0, 0], 0), ([0, 0], 0), ([1, 1], 0), ([1, 1], 0)]
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.count() == 0 and books.size == 0


def test_runs_of_words():
    text = "Go, GO: é1  x\ty\x7fz"
    words = ["go", "go", "é1", "x", "y", "z"]
    for longest in (1, 2, 3, 8):
        runs = Counter(crc32(" ".join(words[i : i + n]).encode()) % 1000 for n in range(1, longest + 1) for i in range(7 - n if n < 7 else 0))
        count, found = resampling.scan_runs(text.encode(), longest, 1000)
        assert (count, Counter(found.tolist())) == (6, runs)
    assert resampling.scan_runs(b" .,")[0] == 0


def test_draw_towards_target(spark, documents, texts):
    target = [texts[4], texts[4][:200], None, ""]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    held = {i: features(t) for i, t in texts.items()}
    corpus, wanted = Counter(b for _, f in held.values() for b in f), Counter(b for t in target for b in features(t)[1])
    total, of_target = corpus.total() + 10_000, wanted.total() + 10_000
    expected = {}
    for i, (words, found) in held.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * of_target))) for b in found)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((i for i, (words, _) in held.items() if words >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long_enough[: len(long_enough) * 40 // 100], 1):
        expected[i][3] = rank
    table = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resampling.draw_like(documents, table, percent=40).collect()
    assert {r["doc_id"]: list(r)[1:] for r in drawn} == expected
    assert expected[4][3] is not None
    assert resampling.draw_like(documents.limit(0), table).count() == 0
    twice = resampling.draw_like(documents.union(documents), table.limit(0), percent=100, least_words=0).collect()
    assert sorted(r["rank"] for r in twice) == list(range(1, 33))


def test_described_texts():
    lists = {"idiot": True, "dull": False}
    plain = toxicity.describe("You are an idiot, idiot! A dull one.", lists)
    assert plain[:6] == [2, 25, 1, 12.5, 2, 2]
    assert toxicity.describe("1d1ot i.d.i.o.t idi0t", lists)[6] == 3
    assert toxicity.describe("", lists) == [0] * 12
    # Long runs without a match take time in proportion to their length.
    assert len(toxicity.describe("a" * 2_000_000 + "1" * 2_000_000 + ".a" * 500_000, lists)) == 12


def test_held_out_toxicity(spark, data_dir):
    location = f"{data_dir}/sf0.1"
    labels = queries.read(spark, location, "labels").select("doc_id", "toxic")
    scored = queries.document_toxicity(spark, location).join(labels, "doc_id").where("held_out").collect()
    hits = Counter((r["toxic"], r["predicted"]) for r in scored)
    assert hits[1, 1] / (hits[1, 1] + hits[1, 0]) > 0.85 and hits[0, 0] / (hits[0, 0] + hits[0, 1]) > 0.98
    near = [r["toxic"] for r in scored if r["score"] > 0.9]
    assert sum(near) / len(near) > 0.85


def test_toxicity_without_examples(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None), (None, 1), (4, 7), (99, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents, model).collect()
    assert len(scored) == 16 and {r["score"] for r in scored} == {0.0}
    assert toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels.limit(0))).count() == 16
    assert toxicity.learn_toxicity(documents.limit(0), labels).trees is None


def test_toxicity_of_odd_rows(spark):
    rows = [(i, f"some words {'you idiot' if i % 3 == 0 else 'and others'} here {i}", "x") for i in range(200)] + [(500, None, "x"), (501, "", "x"), (501, "", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    scored = toxicity.score_toxicity(table, model).collect()
    assert len(scored) == 203 and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] > 0.5) == (r["doc_id"] % 3 == 0) for r in scored if r["doc_id"] < 200)
    assert toxicity.score_toxicity(table.limit(0), model).count() == 0
