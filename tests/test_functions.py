"""Column helpers: calendar days, labels, the delay formula and name matching.

All file and attribute names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from vaultlens.functions.dates import as_of_column, date_label, days_between, delay
from vaultlens.functions.designations import designation, designation_key, related_pattern
from vaultlens.functions.matching import full_match, matches, name_equals
from vaultlens.settings import COMPANION_TEMPLATE


def value(spark, expr, data, schema):
    return spark.createDataFrame([data], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2026-09-30 23:59:00", "2026-10-01 00:01:00", 1),
        ("2026-10-01 00:00:00", "2026-10-01 23:59:59", 0),
        ("2026-10-05 00:00:00", "2026-10-01 09:00:00", -4),
        ("2024-02-28 12:00:00", "2024-03-01 01:00:00", 2),
    ],
)
def test_days_between_counts_midnights(spark, start, end, days):
    data = (dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))
    assert value(spark, days_between("a", "b"), data, "a timestamp_ntz, b timestamp_ntz") == days


def test_days_between_null(spark):
    assert value(spark, days_between("a", "b"), (None, dt.datetime(2026, 1, 1)), "a timestamp_ntz, b timestamp_ntz") is None


def test_date_label(spark):
    label = value(spark, date_label("a"), (dt.datetime(2024, 3, 5, 23, 59),), "a timestamp_ntz")
    assert label == "05.03.2024  "
    assert len(label) == 12


@pytest.mark.parametrize("age, expected", [(-3, -3), (0, 1), (1, 1), (2, 2), (40, 40)])
def test_delay_formula(spark, age, expected):
    assert value(spark, delay("a", 1), (age,), "a int") == expected


def test_as_of_literal_and_default(spark):
    fixed = spark.range(1).select(as_of_column("2026-10-01 09:00:00").alias("t"))
    assert fixed.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert fixed.first().t == dt.datetime(2026, 10, 1, 9, 0)
    now = spark.range(1).select(as_of_column(None).alias("t")).first().t
    assert abs((now - dt.datetime.now()).total_seconds()) < 3600 * 24


@pytest.mark.parametrize(
    "name, pattern, expected",
    [
        ("ИГТ.1СБ.SLDDRW", "%сб%.slddrw", True),
        ("Деталь^ИГТ.1.sldprt", "%^игт.%", True),
        ("Деталь^узел.sldprt", "%^игт.%", False),
        ("a\\b.slddrw", "a\\b%", True),  # a backslash in a vault pattern is literal
        ("ab.slddrw", "a\\b%", False),
        ("строка\nдве.slddrw", "%.slddrw", True),
        ("x.slddrw\n", "%.slddrw", False),
        ("Кoрректировка", "%корректировка%", False),  # Latin o
    ],
)
def test_like_matching(spark, name, pattern, expected):
    assert value(spark, matches("n", pattern), (name,), "n string") is expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("ИГТ.123456.789.01.123И1.docx", True),
        ("игт.123456.789.01.123и12 пояснение.DOCX", True),
        ("ИГТ.123456.789.01.123И1.docx ", False),
        ("ИГТ.123456.789.01.123И1.docx\n", False),
        ("ИГT.123456.789.01.123И1.docx", False),  # Latin T
        ("ИГТ.12345Ⅶ.789.01.123И1.docx", False),
        ("ИГТ.123456.789.01.123И1\nдва.docx", True),
        ("ИГТ.123456.789.01.123И2.docx", False),
    ],
)
def test_companion_template(spark, name, expected):
    assert value(spark, full_match("n", COMPANION_TEMPLATE), (name,), "n string") is expected


def test_name_equals_ignores_case_and_trailing_spaces(spark):
    assert value(spark, name_equals("n", "п_Разраб"), ("П_РАЗРАБ  ",), "n string") is True
    assert value(spark, name_equals("n", "п_Разраб"), ("п_Разраб_старый",), "n string") is False


def test_designations(spark):
    name = "ИГТ.123456.789.01.123И1.docx"
    assert value(spark, designation("n"), (name,), "n string") == "ИГТ.123456.789.01.123"
    assert value(spark, designation_key("n"), (name,), "n string") == "игт.123456.789.01.123"
    assert value(spark, related_pattern("n"), (name,), "n string") == "ИГТ.123456.789.01.123СБ%.slddrw"
    assert value(spark, designation("n"), ("short",), "n string") == "short"
    assert value(spark, related_pattern("n"), (None,), "n string") == "СБ%.slddrw"
