"""Generated inputs: the keyed drawing lookup equals a brute-force pattern search, and
the latest-row operator equals a brute-force maximum with ties."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultlens.functions.designations import designation_key
from vaultlens.operators.history import latest_per_key
from vaultlens.operators.lookups import newest_related
from vaultlens.sources.vault import SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# made-up designations: two well-formed ones, a lower-case one and one with a Latin T
PREFIXES = ["ИГТ.100000.001.01.001", "ИГТ.200000.002.02.002", "игт.100000.001.01.001", "ИГT.100000.001.01.001"]
SUFFIXES = ["СБ.slddrw", "сб лист2.SLDDRW", "СБ^копия.slddrw", "СБ.slddrw\n", "СБ.slddrw ", "И1.docx", "СБ.sldasm", "C Б.slddrw"]
DAYS = st.one_of(st.none(), st.integers(0, 60).map(lambda d: dt.datetime(2026, 9, 1) + dt.timedelta(days=d, hours=d % 24)))

documents = st.lists(
    st.tuples(st.sampled_from(PREFIXES), st.sampled_from(SUFFIXES), st.sampled_from([0, 0, 1]), st.lists(DAYS, max_size=3)),
    min_size=1,
    max_size=25,
)


def brute_newest(docs, prefix):
    """Newest date among live documents whose name is LIKE prefix + 'СБ%.slddrw',
    compared case-insensitively; None when none is dated."""
    pattern = re.escape(prefix.lower()) + "сб.*" + re.escape(".slddrw")
    dates = [
        d
        for name, deleted, revs in docs
        if deleted == 0 and re.fullmatch(pattern, name.lower(), re.S)
        for d in revs
        if d is not None
    ]
    return max(dates) if dates else None


@SETTINGS
@given(documents)
def test_keyed_drawing_lookup_equals_pattern_search(spark, rows):
    docs = [(prefix + suffix, deleted, revs) for prefix, suffix, deleted, revs in rows]
    doc_df = spark.createDataFrame(
        [(i, name, None, deleted) for i, (name, deleted, _) in enumerate(docs)], SCHEMAS["v_documents"]
    )
    rev_df = spark.createDataFrame(
        [(i, d) for i, (_, _, revs) in enumerate(docs) for d in revs], SCHEMAS["v_user_revs"]
    )
    newest = {r.designation: r.drawing_ts for r in newest_related(doc_df, rev_df).collect()}
    for prefix in PREFIXES:
        key = prefix.lower()
        assert newest.get(key) == brute_newest(docs, prefix), prefix
    keys = {r.k for r in doc_df.select(designation_key("filename").alias("k")).collect()}
    assert set(newest) <= keys


moves = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(moves)
def test_latest_rows_keep_ties_and_repeats(spark, rows):
    df = spark.createDataFrame(rows, "doc int, nr int, v int")
    got = Counter(tuple(r) for r in latest_per_key(df, ["doc"], "nr").collect())
    best = {}
    for doc, nr, _ in rows:
        if nr is not None:
            best[doc] = max(best.get(doc, nr), nr)
    want = Counter(r for r in rows if r[1] is not None and r[1] == best[r[0]])
    assert got == want
    assert df.where(F.col("nr").isNull()).count() == sum(1 for r in rows if r[1] is None)


def like_brute(text: str, pattern: str) -> bool:
    """LIKE without an escape character: % any run, _ one character, case ignored."""
    regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.lower())
    return re.fullmatch(regex, text.lower(), re.S) is not None


ALPHABET = st.sampled_from(list("aAбБ.^\\\n й"))
pairs = st.lists(
    st.tuples(st.text(ALPHABET, max_size=6), st.text(st.one_of(ALPHABET, st.sampled_from(["%", "_"])), max_size=5)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(pairs)
def test_like_matching_equals_brute_force(spark, rows):
    from vaultlens.functions.matching import matches

    df = spark.createDataFrame(rows, "t string, p string")
    # each pattern is a literal in the helper, so every pattern is evaluated on every text
    exprs = [matches("t", p).alias(f"m{i}") for i, (_, p) in enumerate(rows)]
    for r in df.select("t", *exprs).collect():
        for i, (_, pattern) in enumerate(rows):
            assert r[f"m{i}"] == like_brute(r.t, pattern), (r.t, pattern)
