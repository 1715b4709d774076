"""The filtering stages on rows whose ids are missing, repeated or shared. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLEAN, OTHER, ITEM = (" ".join("".join(pick.choices("aeilmnorst", k=6)) for _ in range(60)) for pick in map(random.Random, range(3)))
SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture
def keep(spark, tmp_path):
    """What a stage keeps of (id, text) rows, sorted."""
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        path = f"{tmp_path}/{stage.__name__}"
        spark.createDataFrame([(i, t, "xx", len(t)) for i, t in rows], SCHEMA).repartition(3).write.parquet(path)
        found = stage(spark, spark.read.parquet(path), str(tmp_path))
        assert found.columns == ["doc_id", "text", "lang", "n_chars"]
        return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)

    return kept


def test_letterless_rows(keep):
    rows = [(1, CLEAN), (1, "12 34"), (None, "56 78"), (None, OTHER), (2, CLEAN), (2, CLEAN)]
    assert keep(corpus_pipeline.known_language, rows) == sorted([rows[0], *rows[3:]], key=str)


def test_one_row_of_each_group(keep):
    rows = [(7, CLEAN), (7, CLEAN), (5, CLEAN), (None, CLEAN), (7, OTHER), (None, ITEM), (None, ITEM)]
    assert keep(corpus_pipeline.one_of_near_duplicates, rows) == sorted([rows[2], rows[4], rows[5]], key=str)


def test_contaminated_rows(keep):
    rows = [(1, CLEAN), (1, ITEM), (None, ITEM + " " + OTHER), (None, OTHER)]
    assert keep(corpus_pipeline.uncontaminated, rows) == sorted([rows[0], rows[3]], key=str)
