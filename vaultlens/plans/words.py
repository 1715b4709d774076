"""Names and comments as text: typing slips in designations, and words that go with returning corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.operators.filters import live
from vaultlens.operators.lookups import drawings
from vaultlens.plans.episodes import CORRECTION_REENTRIES_SQL, correction_reentries
from vaultlens.settings import DESIGNATION_LENGTH
from vaultlens.sources.vault import Vault

# What follows the designation in the names of companion documents.
COMPANION_MARK = "и1"


def _shortened(word: Column) -> Column:
    """The word and all it becomes by leaving out one character."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), left_out))


def _swapped(a: Column, b: Column) -> Column:
    """Whether ``a`` becomes ``b`` by swapping two neighbouring characters."""

    def at(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b

    return F.exists(F.sequence(F.lit(1), F.length(a) - 1), at)


def misspelt_designations(vault: Vault) -> DataFrame:
    """Companion documents without a drawing of their designation, with the drawings' designations one slip away.

    A slip is a wrong, missing or surplus character or two neighbours swapped. Two words one slip apart have a
    shortened form in common, so they are joined by these forms and only then compared; no name meets all others.
    """
    name = F.lower("filename")
    files = live(vault.documents).where(~F.contains("filename", F.lit("^")) & F.contains(name, F.lit(COMPANION_MARK)) & name.endswith(".docx"))
    files = files.select("document_id", "filename", F.substring_index(name, COMPANION_MARK, 1).alias("written"))
    files = files.where(F.length("written").between(DESIGNATION_LENGTH - 1, DESIGNATION_LENGTH + 1))
    known = drawings(vault.documents).select("designation").distinct()
    unknown = files.select("written").distinct().join(known, F.col("written") == F.col("designation"), "left_anti")
    forms = unknown.withColumn("form", F.explode(_shortened(F.col("written"))))
    near = forms.join(known.withColumn("form", F.explode(_shortened(F.col("designation")))), "form").select("written", "designation").distinct()
    distance = F.levenshtein("written", "designation")
    near = near.where((distance == 1) | ((distance == 2) & (F.length("written") == F.length("designation")) & _swapped(F.col("written"), F.col("designation"))))
    return files.join(near, "written").select("document_id", "filename", "written", "designation")


def correction_reason_words(vault: Vault) -> DataFrame:
    """Every word of the revision comments with the number of live files that have it, how many of these returned
    to correction, and how much more often they did than all commented files (lift, NULL where none returned)."""
    words = F.transform(F.split("comment", r"[^\p{L}]+"), F.lower)
    comments = vault.revisions.where("comment IS NOT NULL").select("document_id", F.explode(F.array_distinct(words)).alias("word"))
    comments = comments.where("word != ''").distinct().join(live(vault.documents).select("document_id"), "document_id", "left_semi")
    returned = correction_reentries(vault).select("document_id", F.lit(1).alias("returned"))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(returned, "document_id", "left").na.fill(0, ["returned"])

    usual = marked(comments.select("document_id").distinct()).agg(F.avg("returned")).scalar()
    counted = marked(comments).groupBy("word").agg(F.count(F.lit(1)).alias("documents"), F.sum("returned").cast("long").alias("returned"))
    return counted.withColumn("lift", F.col("returned") / F.col("documents") / F.nullif(usual, F.lit(0.0)))


MISSPELT_DESIGNATIONS_SQL = """WITH known AS (
    SELECT DISTINCT lower(substr(filename, 1, 21)) AS designation FROM v_documents
    WHERE deleted = 0 AND length(filename) > 21 AND lower(substr(filename, 22)) LIKE 'сб%.slddrw'
),
files AS (
    SELECT document_id, filename, split_part(lower(filename), 'и1', 1) AS written FROM v_documents
    WHERE deleted = 0 AND filename NOT LIKE '%^%' AND lower(filename) LIKE '%и1%' AND lower(filename) LIKE '%.docx'
)
SELECT f.*, k.designation
FROM files f JOIN known k ON abs(length(f.written) - 21) <= 1
WHERE f.written NOT IN (SELECT designation FROM known)
  AND len(list_filter(range(1, 23), lambda i: substr(f.written, 1, i - 1) = substr(k.designation, 1, i - 1) AND (
        substr(f.written, i + 1) = substr(k.designation, i + 1)
        OR substr(f.written, i) = substr(k.designation, i + 1)
        OR substr(f.written, i + 1) = substr(k.designation, i)
        OR (substr(f.written, i, 1) = substr(k.designation, i + 1, 1) AND substr(f.written, i + 1, 1) = substr(k.designation, i, 1)
            AND substr(f.written, i + 2) = substr(k.designation, i + 2))))) > 0
"""

CORRECTION_REASON_WORDS_SQL = f"""WITH words AS (
    SELECT DISTINCT r.document_id, lower(unnest(regexp_extract_all(r.comment, '\\p{{L}}+'))) AS word
    FROM v_revisions r JOIN v_documents d ON d.document_id = r.document_id AND d.deleted = 0
),
returned AS (SELECT document_id FROM ({CORRECTION_REENTRIES_SQL})),
usual AS (
    SELECT count(*) FILTER (WHERE document_id IN (SELECT document_id FROM returned)) / count(*) AS share
    FROM (SELECT DISTINCT document_id FROM words)
)
SELECT word, count(*) AS documents, count(*) FILTER (WHERE document_id IN (SELECT document_id FROM returned)) AS returned,
       returned / documents / nullif((SELECT share FROM usual), 0) AS lift
FROM words GROUP BY word
"""
