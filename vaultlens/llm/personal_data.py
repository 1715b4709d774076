"""Find and mask personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns give the certain spans. Looser ones propose further candidates, which boosted
trees judge by their format and the words before them; the trees learn from the certain spans
which formats and contexts go with personal data. Everything runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.llm.boosting import BoostedTrees, boost

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers (++) keep the patterns linear on long runs of letters or digits; \G and
# the look-behind let an address begin only at the start of a run or right after a match.
_PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
_CANDIDATES = (
    r"(?<![^\s@])[^\s@]++@[^\s@]++",
    r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
)
# Two to four digits at a time, as people write numbers to be dialled, with or without the country's code.
_GROUPED = r"^\+?[0-9(]{1,5}(?:[ ().-]+[0-9]{2,4}){2,}$"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Words before a candidate that hint at what it is. All but the last kind speak for personal data.
_HINTS = (
    "(?i)(?:phone|tel|call|fax|mobile|cell|whatsapp)",
    "(?i)(?:card|visa|mastercard|payment|iban|account)",
    "(?i)(?:mail|contact|write|reach)",
    "(?i)(?:order|invoice|version|isbn|page|serial|part)",
)

# Places of the supporting hints among the features.
_SUPPORT = range(7, 10)

# Share of held-out candidates above the threshold that must be personal data.
PRECISION = 0.99
_CONTEXT = 24
_BLOCK = 128
_MARK = "\u0001"


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees
    threshold: float


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, end (code points), value and the text before."""
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\u0002")), pattern, f"{_MARK}$0{_MARK}")
    empty = "cast(array() as array<struct<start:int,end:int,value:string,before:string>>)"
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array(F.expr(empty)).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        match = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("value"), state["before"].alias("before"))
        return F.struct(
            end.alias("at"),
            (~state["inside"]).alias("inside"),
            F.when(state["inside"], state["before"]).otherwise(F.right(piece, F.lit(_CONTEXT))).alias("before"),
            F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"),
        )

    def add(state: Column, block: Column) -> Column:
        """Matches are collected by blocks, so that the list of all isn't copied for each of them."""
        fresh = F.struct(state["at"].alias("at"), state["inside"].alias("inside"), state["before"].alias("before"), F.expr(empty).alias("found"))
        return F.aggregate(
            block, fresh, step, lambda s: F.struct(s["at"].alias("at"), s["inside"].alias("inside"), s["before"].alias("before"), F.concat(state["found"], F.array(s["found"])).alias("found"))
        )

    def blocks(pieces: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(_BLOCK)), lambda i: F.slice(pieces, i, _BLOCK))

    # The pieces are an argument of a function, so that the text is split once and not for every block.
    blocked = F.flatten(F.transform(F.array(F.split(marked, _MARK)), blocks))
    found = F.aggregate(blocked, start, add, lambda state: F.flatten(state["found"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.expr(empty))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def certain_spans(text: Column) -> Column:
    """Spans that fit the strict patterns, sorted: start, kind (place in KINDS) and end.

    Matches of one kind never overlap; those that fail their check (parts of an IP address up to
    255, 12 to 19 digits with a valid check digit, 9 to 15 digits) are dropped.
    """
    checks = (
        lambda m: F.lit(True),
        lambda m: F.regexp_like(m["value"], F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        lambda m: _is_card(m["value"]),
        lambda m: F.length(_digits(m["value"])).between(9, 15),
    )

    def spans(kind: int) -> Column:
        valid = F.filter(_matches(text, _PATTERNS[kind]), checks[kind])
        return F.transform(valid, lambda m: _span(m["start"], F.lit(kind), m["end"]))

    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return F.when(_worth_reading(text), F.array_sort(F.concat(*map(spans, range(len(KINDS)))))).otherwise(none)


def _span(start: Column, kind: Column, end: Column) -> Column:
    return F.named_struct(F.lit("start"), start, F.lit("kind"), kind, F.lit("end"), end)


def _worth_reading(text: Column) -> Column:
    """Whether any pattern can match: most texts have neither a digit nor an @."""
    return F.regexp_like(text, F.lit("[0-9@]"))


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _candidates(text: Column) -> Column:
    """Spans of the loose patterns with their features."""

    def features(match: Column) -> Column:
        value, before = match["value"], match["before"]
        digits = _digits(value)
        hints = [F.regexp_like(before, F.lit(hint)).cast("int") for hint in _HINTS]
        return F.named_struct(
            F.lit("start"),
            match["start"],
            F.lit("end"),
            match["end"],
            F.lit("features"),
            F.array(
                F.contains(value, F.lit("@")).cast("int"),
                F.regexp_like(value, F.lit(r"@[A-Za-z0-9-]+\.[A-Za-z]")).cast("int"),
                F.regexp_like(value, F.lit(_GROUPED)).cast("int"),
                F.when(F.length(digits) < 9, 0).when(F.length(digits) <= 15, 1).otherwise(2),
                F.least(F.length(F.regexp_replace(value, "[0-9+]", "")), F.lit(2)),
                F.least(F.length(F.regexp_replace(value, "[^.]", "")), F.lit(4)),
                _is_card(value).cast("int"),
                *hints,
            ),
        )

    found = F.transform(F.concat(*(_matches(text, pattern) for pattern in _CANDIDATES)), features)
    none = F.expr("cast(array() as array<struct<start:int,end:int,features:array<int>>>)")
    return F.when(_worth_reading(text), found).otherwise(none)


def _overlaps(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def learn_personal_data(documents: DataFrame, text_column: str = "text") -> PersonalDataModel:
    """Learn from all documents which candidates are personal data, from counts per feature set.

    The certain spans are the examples for it; what makes them certain, such as the + of phone numbers, is no
    feature. Other candidates are examples against it, but not where the words before them speak for
    personal data: those are left for the trees to judge. Half of the texts, by hash, train the trees; the others set the threshold, the lowest with at
    least ``PRECISION``.
    """
    text = F.col("text")
    found = (
        documents.select(F.col(text_column).alias("text"))
        .where(_worth_reading(text))
        .select(F.pmod(F.xxhash64("text"), F.lit(2)).alias("part"), certain_spans(text).alias("certain"), F.explode(_candidates(text)).alias("one"))
        .select("part", "one.features", _overlaps(F.col("one"), F.col("certain")).cast("int").alias("personal"))
        .where((F.col("personal") == 1) | (F.greatest(*(F.col("features")[i] for i in _SUPPORT)) == 0))
    )
    counted = found.groupBy("part", "features").agg(F.sum("personal").alias("positive"), F.count("*").alias("n")).collect()
    rows = sorted((r["part"], tuple(r["features"]), r["positive"], r["n"]) for r in counted)
    trees = boost([(f, p, n) for part, f, p, n in rows if part == 0])
    threshold, positive, total = 2.0, 0, 0
    for chance, p, n in sorted(((trees.probability(f), p, n) for part, f, p, n in rows if part == 1), reverse=True):
        positive, total = positive + p, total + n
        if positive >= PRECISION * total:
            threshold = chance
    return PersonalDataModel(trees, max(threshold, 0.5))


def find_personal_data(documents: DataFrame, model: PersonalDataModel, text_column: str = "text") -> DataFrame:
    """Add ``certain`` and ``spans`` to the documents, arrays of start, kind and end, sorted.

    ``certain`` has the spans of the strict patterns; ``spans`` has these and the candidates that the
    model takes for personal data where no certain span lies. Places count in code points, the
    end exclusive. NULL and empty texts have none. Columns named ``certain`` or ``spans`` are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.withColumn("certain", certain_spans(text))

    def kind(features: Column) -> Column:
        return F.when(features[0] == 1, 0).when(features[5] == 3, 1).when((features[6] == 1) | (features[3] == 2), 2).otherwise(3)

    likely = F.filter(
        _candidates(text),
        lambda c: (model.trees.column(lambda i: c["features"][i]) >= model.threshold) & ~_overlaps(c, F.col("certain")),
    )
    added = F.transform(likely, lambda c: _span(c["start"], kind(c["features"]), c["end"]))
    return found.withColumn("spans", F.array_sort(F.concat("certain", added)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[email]``."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mask = F.concat(F.lit("["), names[span["kind"]], F.lit("]"))
        part = F.when(span["start"] >= state["at"], F.array(between, mask)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], part).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
