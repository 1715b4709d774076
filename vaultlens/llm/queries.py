"""The corpus operators applied to the tables of a folder, as jobs of (spark, location).

``location`` holds ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Results carry
the id of each row with counts and digests, so that two runs can be compared without the texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm import decontamination, fingerprints, language, licenses, near_duplicates, packing, personal_data, resampling, suffix_arrays, suffix_trees, toxicity, urls, vector_codes

# Host and path prefixes with a verdict of their own.
SITES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer, from ``folder`` or else the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document. A quarter of the ids is held out of the training, so
    that accuracy can be measured on them."""
    documents = read(spark, location, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(documents.where(~held_out))
    return language.identify(documents, model, keep={"held_out": held_out}).select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which pages to allow or block by their URL: site rules first, then words that mark spam."""
    rules = [urls.site_rule(site, verdict) for site, verdict in SITES]
    judged = urls.judge_urls(read(spark, location, "pages"), [*rules, *urls.SPAM_RULES])
    site = F.when(F.col("pattern").startswith("||"), F.expr("substring(pattern, 3)"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", "pattern")


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """License notices found in every document."""
    found = licenses.find_notices(read(spark, location, "documents"))
    names = F.array_join(F.array_distinct(F.col("notices.license")), ",")
    return found.select("doc_id", F.size("notices").alias("n_notices"), names.alias("licenses"), "notices")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document, as pieces of token ids placed in sequences of 2048 tokens."""
    return packing.packed_documents(read(spark, location, "documents"), tokenizer_definition())


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.group_near_duplicates(read(spark, location, "documents"), shingle_words=3, similarity=0.85)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that contaminates it."""
    found = decontamination.find_benchmark(read(spark, location, "documents"), read(spark, location, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain spans, and all spans."""
    documents = read(spark, location, "documents").select("doc_id", "text")
    model = personal_data.learn_personal_data(documents)
    found = personal_data.find_personal_data(documents, model)
    kinds = F.col("certain.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(personal_data.KINDS)
    ]
    digest = F.sha2(personal_data.span_list(F.col("certain")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.span_list(F.col("spans")).alias("spans"))


def edited_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document before and after an edit that replaces its second half by
    the beginning of the next document, and how alike the fingerprints are."""
    documents = read(spark, location, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next(documents, "doc_id", {"text": F.col("text"), "fingerprint": fingerprints.fingerprint(F.col("text"))})
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    compared = paired.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    compared = compared.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def unrepeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cleaned = suffix_arrays.remove_repeated_bytes(read(spark, location, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occurred earlier."""
    cleaned = suffix_trees.remove_repeated_passages(read(spark, location, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_by_label(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding as four codebook entries, with the squared error of its own and of all with its label."""
    coded, codebooks = vector_codes.compress(read(spark, location, "embeddings"), label_column="label")
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return vector_codes.with_group_error(coded, "label").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The chance that every document is toxic. The labels of a quarter of the ids are held out of the
    learning, so that the scores can be measured on them."""
    documents = read(spark, location, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.learn_toxicity(documents, read(spark, location, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model, keep={"held_out": held_out})
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_like_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """A weighted draw of a twentieth of the documents, those that read most like the benchmark's texts."""
    return resampling.draw_like(read(spark, location, "documents"), read(spark, location, "benchmark"))
