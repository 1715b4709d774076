"""Prepare a table of documents for training: from raw texts to packed sequences.

Each stage takes (spark, documents, location) and gets what the stage before kept. All but the
last return the columns of the documents table. :func:`run` applies them in order and stores the
documents between stages. Every row is judged by its own text, also where ids are missing or shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm import decontamination, language, near_duplicates, packing, personal_data
from vaultlens.llm.queries import read, tokenizer_definition
from vaultlens.sources.workspace import materialize


def _whole_rows(documents: DataFrame) -> DataFrame:
    """Each row as its text and one value ``others``, so that a verdict on the text comes with the row."""
    return documents.select(F.struct(*(c for c in documents.columns if c != "text")).alias("others"), "text")


def _rows(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select("others.*", "text").select(columns)


def known_language(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Drop texts without a letter, whose language nobody can tell. Short texts stay even where the
    prediction is unsure."""
    # The training samples by id; rows without one get a number, so that they don't count as one text.
    numbered = documents.withColumn("doc_id", F.coalesce("doc_id", F.monotonically_increasing_id()))
    found = language.identify(_whole_rows(documents), language.learn_languages(numbered), id_column="others", keep_text=True)
    return _rows(found.where(F.col("lang_pred") != language.UNKNOWN), documents.columns)


def one_of_near_duplicates(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none has an id.

    Rows are numbered and stored first, since numbers given anew could differ.
    """
    rows = materialize(documents.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates.group_near_duplicates(rows, id_column="_row").select("_row", "component_id")
    members = materialize(groups.join(rows.select("_row", "doc_id"), "_row"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first["_row"].alias("_row"))
    # Stored, so that Spark knows their size and moves the texts only where they are too many to send around.
    dropped = materialize(members.join(kept, "_row", "left_anti").select("_row"))
    return rows.join(dropped, "_row", "left_anti").select(documents.columns)


def uncontaminated(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = decontamination.find_benchmark(_whole_rows(documents), read(spark, location, "benchmark"), id_column="others", keep_text=True)
    return _rows(found.where(~decontamination.contaminated()), documents.columns)


def without_personal_data(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Mask personal data in the texts and count their characters anew."""
    found = personal_data.find_personal_data(documents, personal_data.learn_personal_data(documents))
    texts = found.withColumn("text", personal_data.masked(F.col("text"), F.col("spans")))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def packed(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Place the documents' token ids in training sequences."""
    return packing.packed_documents(documents, tokenizer_definition())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("contamination", uncontaminated),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents table of ``location``."""
    documents = read(spark, location, "documents")
    for _, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, location))
    return STAGES[-1][1](spark, documents, location)
