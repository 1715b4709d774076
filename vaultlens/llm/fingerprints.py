"""Fingerprints that show whether two texts are equal, how alike they are and where they differ.

A fingerprint is a Merkle tree: pieces of sentences hash into paragraphs, paragraphs into sections
and sections into the root. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sections end at an empty line, paragraphs at a line break. Each part keeps its separator, so the
# root covers every character.
_PARTS = (r"(?<=\n\n)", r"(?<=\n)")

# A word with what follows it up to the next. In scripts written without spaces, and outside of
# words, every character counts as one.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"(?s)[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]{{1,24}}[^\p{{L}}\p{{M}}\p{{N}}]{{0,8}}|."

# Pieces end with a sentence (. ! or ? with a space), at a line break or after so many characters.
_PIECE = r"(?s).{1,64}?(?:(?<=\n|[.!?] )(?!\n)|\z)|.{64}"

# One in so many different words ends a piece.
_WORDS_PER_CUT = 8


# Hexadecimal digits of a section's, a paragraph's and a piece's digest in the lists of a fingerprint.
_LISTED = (16, 8, 8)


def _pieces(paragraph: Column) -> Column:
    """Sentences, cut further after words chosen by their hash, so that an edit changes only the
    pieces around it. An empty line marks these cuts, since a paragraph has none."""

    def marked(word: Column) -> Column:
        cut = (F.xxhash64(word) % _WORDS_PER_CUT == 0) & ~F.endswith(word, F.lit("\n"))
        return F.when(cut, F.concat(word, F.lit("\n\n"))).otherwise(word)

    words = F.regexp_extract_all(paragraph, F.lit(_WORD), F.lit(0))
    return F.regexp_extract_all(F.array_join(F.transform(words, marked), ""), F.lit(_PIECE), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The levels of a text's tree from the root down, joined by ``/``; digests joined by ``,``.

    Equal texts have equal fingerprints. NULL counts as an empty text. Every level is computed from
    whole 128-bit digests of the one below, so different texts have different roots; the lists
    below the root have shortened digests.
    """

    def split(part: Column, level: int) -> Column:
        if level == len(_PARTS):
            return F.transform(_pieces(part), F.md5)
        parts = F.filter(F.split(part, _PARTS[level]), lambda p: p != "")
        return F.transform(parts, lambda p: split(p, level + 1))

    def joined(parts: Column) -> Column:
        return F.md5(F.array_join(parts, ""))

    def listed(digests: Column, level: int) -> Column:
        return F.array_join(F.transform(digests, lambda d: F.left(d, F.lit(_LISTED[level]))), ",")

    def levels(tree: Column) -> Column:
        paragraphs = F.transform(tree, lambda section: F.transform(section, joined))
        pieces = listed(F.flatten(F.flatten(tree)), 2)
        return F.transform(F.array(paragraphs), lambda p: upper_levels(p, pieces))[0]

    def upper_levels(paragraphs: Column, pieces: Column) -> Column:
        sections = F.transform(paragraphs, joined)
        return F.concat_ws("/", joined(sections), listed(sections, 0), listed(F.flatten(paragraphs), 1), pieces)

    # Lambdas bind the tree and its paragraphs, so that these are computed once for all levels.
    return F.transform(F.array(split(F.coalesce(text, F.lit("")), 0)), levels)[0]


def likeness(one: Column, other: Column) -> Column:
    """Shared share of the different pieces of two fingerprinted texts: 1 if they are equal."""
    pieces = [F.split(F.substring_index(f, "/", -1), ",") for f in (one, other)]
    shared = F.size(F.array_intersect(*pieces)) / F.size(F.array_union(*pieces))
    return F.when(one == other, 1.0).otherwise(shared)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Places (from 0) of the first text's paragraphs that the other text lacks."""
    paragraphs = [F.split(F.split(f, "/")[2], ",") for f in (one, other)]
    places = F.transform(paragraphs[0], lambda p, i: F.when(F.array_contains(paragraphs[1], p), -1).otherwise(i))
    return F.when(one == other, F.array().cast("array<int>")).otherwise(F.array_remove(places, -1))


def with_next(documents: DataFrame, id_column: str, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` and, as ``next_<name>``, their values in the row with the next larger id.

    After the last row comes the first. Rows are dealt into blocks of neighbouring ids, and the
    first row of each block also goes to the block before, so each text is shuffled once and no task
    gets all rows. Rows without an id are left out; of rows that share an id, each one's next
    is another until the last. Block limits are quantiles; the driver holds one per block.
    """
    spark = documents.sparkSession
    rows = documents.where(F.col(id_column).isNotNull())
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = F.percentile_approx(id_column, [i / blocks for i in range(1, blocks)], 10 * blocks)
    least, inner = rows.agg(F.min(id_column), quantiles).first()
    limits = sorted({least, *(inner or [])}) if least is not None else [0]

    # Two steps of about the square root of the number of limits find a row's block.
    width = max(1, round(len(limits) ** 0.5))
    coarse, every = F.array(*map(F.lit, limits[::width])), F.array(*map(F.lit, limits))
    own = F.col(id_column)
    passed = F.size(F.filter(coarse, lambda limit: limit <= own)) - 1
    block = passed * width + F.size(F.filter(F.slice(every, passed * width + 1, width), lambda limit: limit <= own)) - 1
    before = F.pmod(F.col("_block") - 1, F.lit(len(limits)))
    copies = F.array(F.struct(F.col("_block").alias("_in"), F.lit(False).alias("_copy")), F.struct(before.alias("_in"), F.lit(True).alias("_copy")))
    dealt = rows.withColumn("_block", block)
    dealt = dealt.withColumn("_place", F.explode(F.when(F.element_at(every, F.col("_block") + 1) == own, copies).otherwise(F.slice(copies, 1, 1))))
    dealt = dealt.select("*", "_place.*").repartition("_in").withColumns(columns)
    order = Window.partitionBy("_in").orderBy("_copy", id_column, F.xxhash64(*columns))
    following = F.lead(F.struct(*columns)).over(order)
    found = dealt.withColumn("_next", following).where(~F.col("_copy"))
    return found.select(*documents.columns, *(c for c in columns if c not in documents.columns), *(F.col("_next")[c].alias(f"next_{c}") for c in columns))
