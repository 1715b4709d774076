"""The other corpus operators on small rows, against brute force or expected values."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from vaultlens.llm import decontamination, fingerprints, language, licenses, near_duplicates, packing, personal_data, queries, urls


def test_near_duplicates(documents, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(documents, shingle_words=3, similarity=0.85).collect()}
    assert {i: (len(s), group[i], group[i] == i) for i, s in sets.items()} == {i: tuple(r)[1:] for i, r in found.items()}
    assert near_duplicates.group_near_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_in_blocks(documents, monkeypatch):
    whole = sorted(near_duplicates.group_near_duplicates(documents).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 60)
    assert sorted(near_duplicates.group_near_duplicates(documents).collect()) == whole


def test_half_alike_chain_is_compared_in_proportion(spark, monkeypatch):
    """Sets that share a band only with their neighbours form one chain of candidates."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 60)
    none = spark.createDataFrame([], "node long, component long")
    for length in (100, 400):
        rows = [(i, 30, band, 60) for i in range(length) for band in (i, i + 1)]
        placed = near_duplicates.between_groups(spark.createDataFrame(rows, "node long, size long, band long, total long"), none).collect()
        together = {}
        for r in placed:
            together.setdefault((r["unit"], r["low"], r["high"]), set()).add(r["node"])
        assert {(i, i + 1) for i in range(length - 1)} <= {tuple(sorted(group)) for group in together.values()}
        assert len(placed) <= 4 * length


def test_linked_sets_are_not_compared_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 60)
    banded = spark.createDataFrame([(i, 30, 7, 3000) for i in range(100)], "node long, size long, band long, total long")
    linked = spark.createDataFrame([(i, 0) for i in range(100)], "node long, component long")
    assert near_duplicates.between_groups(banded, linked).isEmpty()
    placed = near_duplicates.between_groups(banded, linked.where("node != 50")).collect()
    blocks = {}
    for r in placed:
        blocks.setdefault((r["low"], r["high"]), set()).add(r["node"])
    assert set().union(*(nodes for nodes in blocks.values() if 50 in nodes)) == set(range(100))
    assert len(placed) < 200


def test_benchmark_windows(spark):
    item = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([("a", item), ("b", "Short Item!"), ("c", None), ("d", "")], "item_id string, text string")
    rows = [(1, f"Before, {item.upper()} after"), (2, "a short  item, short item"), (3, item[:20]), (4, None)]
    found = decontamination.find_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[1:4] for r in found] == [(17, 15, ["a"]), (5, 4, ["b"]), (7, 0, []), (0, 0, [])]
    assert [rows[0][1][s["start"] : s["end"]] for s in found[0]["spans"]] == [item.upper()]


@pytest.mark.parametrize("part_characters", [decontamination.PART_CHARACTERS, 400])
def test_benchmark_against_every_window(spark, documents, texts, part_characters, monkeypatch):
    """Also with a benchmark whose windows are spread over many automatons."""
    monkeypatch.setattr(decontamination, "PART_CHARACTERS", part_characters)
    items = {"a": texts[4][100:400], "b": texts[4][300:500].upper(), "c": "Word", "d": "la " * 14, "e": texts[13][5000:5400], "f": None, "g": ""}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in texts.items():
        own, hit, names = words(text), set(), []
        for name, item in items.items():
            size = min(13, len(words(item)))
            windows = {tuple(words(item)[k : k + size]) for k in range(len(words(item)) - size + 1)} if size else set()
            found = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows]
            names += [name] if found else []
            hit.update(k + n for k in found for n in range(size))
        expected[i] = (len(own), len(hit), names)
    benchmark = spark.createDataFrame([*items.items(), (None, "word")], "item_id string, text string")
    found = decontamination.find_benchmark(documents, benchmark, keep_text=True).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 200
    for r in found:
        assert sum(len(words(r["text"][s["start"] : s["end"]])) for s in r["spans"]) == r["n_hit"]
    assert decontamination.find_benchmark(documents.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in decontamination.find_benchmark(documents, benchmark.limit(0)).collect()} == {0}


def test_url_rules(spark):
    pages = ["http://A.example.com/en/1", "https://www.example.com/en/", "http://x.net/es/", "http://x.net/de", "http://a.com", "no url", None, "http://free-pills.org/a", "http://example.community/en/"]
    rules = [*(urls.site_rule(*site) for site in queries.SITES), *urls.SPAM_RULES]
    judged = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["pattern"], r["verdict"]) for r in judged] == [
        ("a.example.com", "/en/1", "||example.com/en/", "block"),
        ("www.example.com", "/en/", "||www.example.com/en/", "allow"),
        ("x.net", "/es/", "||net/es/", "block"),
        ("x.net", "/de", None, "allow"),
        ("a.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("free-pills.org", "/a", "^pills^", "block"),
        ("example.community", "/en/", None, "allow"),
    ]


def test_license_notices(spark):
    rows = [(1, "Some text. Released under the MIT License. More."), (2, "Licensed under the new Apache License, Version 2.0!"), (3, "the license of the under"), (4, None)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n["license"] for n in r["notices"]] for r in found] == [["MIT"], ["Apache-2.0"], [], []]
    notice = found[0]["notices"][0]
    assert rows[0][1][notice["start"] : notice["end"]] == "Released under the MIT License"


def test_related_licenses(spark):
    """Notices as files have them, with small changes, next to relatives with nearly the same words."""
    bsd = licenses._BSD_CONDITIONS
    texts = {
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-SA-4.0": "This text is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under the Creative Commons Attribution 4.0 International License, see there.",
        "GPL-2.0": "This file is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version.",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, you can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "BSD-2-Clause": bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR",
        "BSD-3-Clause": bsd.replace("met: ", "met: * ") + licenses._BSD_NAMES + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR",
    }
    table = spark.createDataFrame([(name, f"First words. {text} And last ones.", "x") for name, text in texts.items()] + [("none", "", "x")], "doc_id string, text string, notices string")
    found = {r["doc_id"]: [n["license"] for n in r["notices"]] for r in licenses.find_notices(table).collect()}
    assert found == {name: [name] for name in texts} | {"none": []}
    assert licenses.find_notices(table.limit(0)).count() == 0


@pytest.mark.parametrize("between", [" ", " or so ", "\n* part: "])
def test_repeated_license_notices(spark, between):
    rows = [(i, "Some words first. " + between.join([text] * 5) + " and more after it.") for i, (_, text) in enumerate(licenses.NOTICES)]
    found = {r["doc_id"]: r["notices"] for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, text) in enumerate(licenses.NOTICES):
        starts = [18 + k * (len(text) + len(between)) for k in range(5)]
        assert [(n["license"], n["coverage"], n["start"]) for n in found[i]] == [(name, 1.0, start) for start in starts]


def test_tokens_and_packing(documents, texts):
    from tokenizers import Tokenizer

    definition = queries.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    packed = packing.packed_documents(documents, definition, capacity=64).collect()
    size = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert {i: sum(r["length"] for r in packed if r["doc_id"] == i) for i in texts} == size
    sequences = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 64 and len(sequences) <= -(-sum(size.values()) // 64) + 1


def test_personal_data(spark):
    # Addresses and numbers are made up.
    text = "Mail a.b%c@mail.example.com or 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +1 (234) 555-0000. 😀 x@y.zz"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1 2 3 " * 50_000), (4, "\u0001+1 234 567 890")], "doc_id long, text string")
    model = personal_data.learn_personal_data(rows)
    found = personal_data.find_personal_data(rows, model).withColumn("masked", personal_data.masked(F.col("text"), F.col("certain"))).orderBy("doc_id").collect()
    assert [(personal_data.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found[0]["certain"]] == [
        ("email", "a.b%c@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-0000"), ("email", "x@y.zz"),
    ]
    assert found[0]["masked"] == "Mail [email] or 10.0.0.256 and [ip], card [card], call [phone]. 😀 [email]"
    assert found[1]["certain"] == [] and found[1]["masked"] is None and found[3]["masked"] == "\u0001[phone]"


def test_personal_data_without_telling_format(spark):
    """Numbers without a country code, marked by hand. All numbers, names and addresses are made up for the test."""
    pick = random.Random(4)
    number = lambda: " ".join(str(pick.randint(10 ** (n - 1), 10**n - 1)) for n in (3, 3, 4))
    known = [f"please {pick.choice(['call', 'phone', 'fax'])} +{pick.randint(1, 99)} {number()} today" for _ in range(300)]
    other = [f"{pick.choice(['order', 'total', 'serial', 'page'])} {number()} shipped" for _ in range(300)]
    marked = [(i, f"{word} {number()} now", word in ("call", "phone", "mobile", "tel")) for i, word in enumerate(["call", "phone", "order", "mobile", "serial", "tel", "counted", "invoice"] * 5)]
    corpus = spark.createDataFrame([(t,) for t in known + other], "text string")
    model = personal_data.learn_personal_data(corpus)
    found = personal_data.find_personal_data(spark.createDataFrame(marked, "doc_id long, text string, personal boolean"), model).collect()
    hits = [r["personal"] for r in found if r["spans"]]
    assert sum(hits) >= 0.9 * 20 and sum(hits) >= 0.9 * len(hits)
    assert all(r["certain"] == [] for r in found)


def test_many_addresses_in_one_text(spark):
    text = "ab@cd.ef " * 3000 + "7" * 300_000
    found = spark.createDataFrame([(text,)], "text string").select(personal_data.certain_spans(F.col("text")).alias("spans")).first()["spans"]
    assert [(s["start"], s["end"]) for s in found] == [(9 * i, 9 * i + 8) for i in range(3000)]


def test_fingerprints(spark, documents):
    rows = [(1, "One. Two. Three.\nFour."), (2, "One. Two. Three.\nFive."), (3, None), (4, "One. Two. Three.\nFour.")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("f", fingerprints.fingerprint(F.col("text")))
    f = {r["doc_id"]: r["f"] for r in table.collect()}
    assert f[1] == f[4] != f[2]
    pair = spark.createDataFrame([(f[1], f[2])], "a string, b string")
    assert tuple(pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.changed_paragraphs(F.col("a"), F.col("b"))).first()) == (0.6, [1])
    following = fingerprints.with_next(documents, "doc_id", {"text": F.coalesce("text", F.lit(""))}).collect()
    texts = {r["doc_id"]: r["text"] for r in following}
    assert {r["doc_id"]: r["next_text"] for r in following} == {i: texts[i % 16 + 1] for i in texts}


@pytest.mark.parametrize("unit", ["word{} ", "x{}=y;", "{},"])
def test_likeness_of_long_sentences(spark, unit):
    first, second, other = ("".join(unit.format(i) for i in range(a, a + 200)) for a in (0, 1000, 2000))
    han = ["".join(chr(0x4E00 + (i * i * 7 + a) % 5000) for i in range(200)) for a in (0, 1000, 2000)]
    rows = [(first + second, first + other), (first + second, "new " + first + second), ("".join(han[:2]), han[0] + han[2]), ("la " * 100, "la " * 50 + other)]
    prints = [fingerprints.fingerprint(F.col(c)) for c in "ab"]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(*prints)).collect()]
    assert 0.2 < near[0] < 0.5 and 0.9 < near[1] < 1 and 0.2 < near[2] < 0.5 and near[3] > 0


def test_roots_of_different_texts(spark):
    texts = spark.range(300_000).select(F.explode(F.array(F.concat(F.lit("text "), "id"), F.concat(F.lit("text "), "id", F.lit("\n")))).alias("text"))
    root = F.substring_index(fingerprints.fingerprint(F.col("text")), "/", 1)
    assert texts.select(root.alias("root")).distinct().count() == 600_000


def test_held_out_languages(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    predicted = queries.document_languages(spark, location).join(queries.read(spark, location, "documents"), "doc_id")
    right = predicted.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in language.identify(odd, None).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("similarity", [0.8, 0.85, 1.0])
def test_bands_miss_few_pairs(similarity):
    bands = near_duplicates.band_count(similarity)
    assert (1 - similarity**near_duplicates.BAND_ROWS) ** bands <= near_duplicates.MISS_CHANCE
