"""Overdue risk: which files now in correction are likely to become overdue.

A file becomes overdue when it stays at its latest workflow move for more than the grace
period. The history holds many finished stays: every move that was followed by the next
numbered move. Each such stay is a labelled case (did it last more than ``grace_days``
calendar days?), and so is every latest move already older than the grace period. A
logistic regression is fitted on those examples with Spark ML and then scores the files
that are in a correction status but not yet overdue.

A document can hold a large share of the history. So its stays are found in blocks of
move numbers, and file features are joined only to a bounded sample of stays and to the
files that are scored. Examples are split into training and held-out sets by a hash of the
document id, so all stays of one file fall on the same side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.dates import as_of_column, days_between
from vaultlens.operators.folders import project_level, project_links
from vaultlens.plans.corrections import correction_candidates
from vaultlens.plans.stays import with_neighbours, workflow_steps
from vaultlens.settings import GRACE_DAYS, PROJECTS_ANCHOR
from vaultlens.sources.vault import Vault
from vaultlens.sources.workspace import materialize

# Features known when a stay begins: how far along its workflow the file is, when the move
# happened, and how long the previous stay lasted.
NUMERIC_FEATURES = ("log_step", "hour", "weekday", "prev_gap", "has_prev")
# Features of the file: its name's extension and the author of its first revision. They are
# hashed into a fixed number of columns, however many values there are.
FILE_FEATURES = ("extension", "author")
HASHED_COLUMNS = 256

# Fitting and testing the model take about this many stays at most, picked by a hash.
MOST_EXAMPLES = 1_000_000


def stay_examples(vault: Vault, as_of=None, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Stays at a move with what is known when they begin and, where known, their outcome.

    ``overdue`` is 1 when the stay lasted more than ``grace_days`` calendar days, 0 when
    the next move came sooner, NULL when the stay is still open and not yet that long.
    ``is_latest`` marks the stays at each document's highest transition number. A stay
    followed only by moves without a date is left out, since its end is unknown.
    """
    now = as_of_column(as_of)
    latest = vault.transitions.groupBy("document_id").agg(F.max("transition_nr").alias("transition_nr"))
    stays = with_neighbours(workflow_steps(vault)).join(
        latest.withColumn("is_latest", F.lit(True)), ["document_id", "transition_nr"], "left"
    )
    is_latest = F.coalesce("is_latest", F.lit(False))
    # a stay whose next move lies after the run time is still open at the run time
    open_stay = F.col("next_ts").isNull() | (F.col("next_ts") > now)
    stay_days = F.when(open_stay, days_between("ts", now)).otherwise(days_between("ts", "next_ts"))
    return stays.where(F.col("next_ts").isNotNull() | is_latest).select(
        "document_id",
        "transition_nr",
        "ts",
        is_latest.alias("is_latest"),
        F.when(~open_stay, (stay_days > grace_days).cast("int"))
        .when(stay_days > grace_days, F.lit(1))
        .alias("overdue"),
        F.log1p(F.greatest(F.col("transition_nr"), F.lit(0)).cast("double")).alias("log_step"),
        F.hour("ts").cast("double").alias("hour"),
        F.dayofweek("ts").cast("double").alias("weekday"),
        F.coalesce(days_between("prev_ts", "ts"), F.lit(0)).cast("double").alias("prev_gap"),
        F.col("prev_ts").isNotNull().cast("double").alias("has_prev"),
    )


def with_file_features(stays: DataFrame, vault: Vault) -> DataFrame:
    """Add each file's ``extension`` and the ``author`` of its first revision (the smallest id
    where there are several). Unknown ones are NULL."""
    extension = F.lower(F.regexp_extract(F.rtrim("filename"), r"\.([^.\s]+)$", 1))
    files = vault.documents.select("document_id", F.nullif(extension, F.lit("")).alias("extension"))
    first = vault.revisions.where("rev_nr = 1").groupBy("document_id").agg(F.min("user_id").cast("string").alias("author"))
    return stays.join(files, "document_id", "left").join(first, "document_id", "left")


def held_out(df: DataFrame, fraction: float = 0.2, seed: int = 17) -> DataFrame:
    """True for the rows of the held-out documents (about ``fraction`` of them)."""
    bucket = F.pmod(F.xxhash64(F.col("document_id"), F.lit(seed)), F.lit(1000))
    return df.withColumn("held_out", bucket < int(fraction * 1000))


def risk_pipeline() -> Pipeline:
    """Feature assembly and logistic regression, all Spark ML stages."""
    hasher = FeatureHasher(inputCols=list(FILE_FEATURES), outputCol="file_features", numFeatures=HASHED_COLUMNS)
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "file_features"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hasher, assembler, scaler, model])


@dataclass
class RiskModel:
    """A fitted model with its area under the ROC curve on held-out documents."""

    model: PipelineModel
    held_out_auc: float
    training_rows: int


def fit_risk_model(
    vault: Vault,
    as_of=None,
    grace_days: int = GRACE_DAYS,
    stays: DataFrame | None = None,
    most_examples: int = MOST_EXAMPLES,
) -> RiskModel:
    """Fit the model on the stays of the training documents; score the held-out ones.

    ``stays`` are the rows of :func:`stay_examples` when the caller already has them. Of those
    with a known outcome, about ``most_examples`` are used. They are written to the checkpoint
    folder once, so the training passes and a lost executor read the written copy instead of
    repeating the joins.
    """
    if stays is None:
        stays = materialize(stay_examples(vault, as_of, grace_days))
    known = stays.where(F.col("overdue").isNotNull())
    share = most_examples / max(1, known.count())
    picked = known.where(F.xxhash64("document_id", "transition_nr") / 2.0**64 + 0.5 <= share)
    examples = materialize(held_out(with_file_features(picked, vault)).withColumn("label", F.col("overdue").cast("double")))
    train = examples.where(~F.col("held_out"))
    test = examples.where(F.col("held_out"))
    model = risk_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(model.transform(test))
    return RiskModel(model, float(auc), train.count())


def overdue_risk(vault: Vault, as_of=None, grace_days: int = GRACE_DAYS, **params) -> DataFrame:
    """Files in a correction status whose latest move is not yet overdue, with the
    estimated probability that they will be.

    Columns: ``document_id, filename, last_ts, age_days, overdue_probability, at_risk``
    (``at_risk`` when the probability is at least one half).
    """
    stays = materialize(stay_examples(vault, as_of, grace_days))
    fitted = fit_risk_model(vault, as_of, grace_days, stays=stays)
    now = as_of_column(as_of)
    open_stays = stays.where(F.col("is_latest") & F.col("overdue").isNull())
    candidates = correction_candidates(vault, **params)
    scored = fitted.model.transform(with_file_features(open_stays.join(candidates, "document_id"), vault))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "document_id",
        "filename",
        F.col("ts").alias("last_ts"),
        days_between("ts", now).cast("int").alias("age_days"),
        probability.alias("overdue_probability"),
        (probability >= 0.5).alias("at_risk"),
    )


def overdue_risk_by_project(vault: Vault, as_of=None, grace_days: int = GRACE_DAYS, anchor: str = PROJECTS_ANCHOR) -> DataFrame:
    """Per project: the scored files (in correction, not yet overdue) linked to it, the
    expected number of them that become overdue (the sum of their probabilities) and how
    many are at risk. A file linked to a project through several folders counts once."""
    scored = overdue_risk(vault, as_of, grace_days).groupBy("document_id").agg(
        F.max("overdue_probability").alias("p"), F.max(F.col("at_risk").cast("int")).alias("at_risk")
    )
    level = project_level(vault.folders, vault.folder_tree, anchor)
    projects = project_links(vault.doc_folders, vault.folder_tree, vault.folders, level).select(
        "document_id", "project_id", "project_name"
    ).distinct()
    return (
        scored.join(projects, "document_id")
        .groupBy("project_id", "project_name")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("p").alias("expected_overdue"),
            F.sum("at_risk").cast("long").alias("at_risk"),
        )
    )
