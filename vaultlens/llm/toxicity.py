"""Score texts for toxicity with boosted trees over a few numbers that describe each text.

The numbers are how densely words from learned word lists occur, how often they stand near "you", and the
shares of capitals, signs and disguised words. The word lists, the trees and the calibration of their scores
to chances are learned from labelled texts. Only word lists and trees travel, not texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.sources.workspace import materialize

# Learning reads about this many labelled texts at most, chosen by the hashes of their ids.
TRAINING_TEXTS = 50_000

# The longest word lists, and the fewest toxic texts that a listed word must occur in.
LISTED_WORDS = 2_000
LEAST_TEXTS = 5

# A word belongs to the strong list from this certain log-odds of toxic texts on, to the mild one from the other.
STRONG, MILD = 3.5, 1.0

# How many words apart an insult and a word for the reader may be.
NEAR = 5

# Words for the reader in English, German, French, Spanish and Russian.
READER = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros ты тебя тебе твой вы вас вам ваш".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<![^\W_])[^\W_]++(?:[@$!|*.+-]++[^\W_]++)++|(?<![^\W_])(?:[^\W\d_]++[0-9]|[0-9]++[^\W\d_])[^\W_]*+")
_LETTERS_FOR = str.maketrans("0134578@$!|", "oieastbasil", "*.+-")
_CAPITALS = bytes(range(0x41, 0x5B))
_STRESS = b"!?"
_SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


@dataclass(frozen=True)
class ToxicityModel:
    """Without ``trees`` every text gets ``share``, the share of toxic texts among those learned from."""

    share: float
    words: dict[str, bool]  # True for the strong list
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def describe(text: str, listed: dict[str, bool]) -> list[float]:
    """The numbers for one text, all 0 for an empty one. ``listed`` holds the word lists."""
    words = _WORD.findall(text.lower())
    found = [(i, w) for i, w in enumerate(words) if w in listed]
    strong = [i for i, w in found if listed[w]]
    disguised = _DISGUISED.findall(text)
    uncovered = sum(w.lower().translate(_LETTERS_FOR) in listed for w in disguised)
    near = sum(any(w in READER for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in strong)
    data = text.encode("utf-8", "replace")
    length, total = max(1, len(data)), max(1, len(words))
    return [
        float(len(strong)),
        100 * len(strong) / total,
        float(len({words[i] for i in strong})),
        100 * (len(found) - len(strong)) / total,
        float(len({w for _, w in found})),
        float(near),
        float(uncovered),
        100 * len(disguised) / total,
        *(100 * (len(data) - len(data.translate(None, kind))) / length for kind in (_CAPITALS, _STRESS, _SIGNS)),
        math.log1p(len(words)),
    ]


def _described(texts: DataFrame, listed: dict[str, bool]) -> DataFrame:
    """The columns of ``texts`` with the numbers of ``_text`` as a vector in its place."""
    sent = texts.sparkSession.sparkContext.broadcast(listed)
    others = [c for c in texts.columns if c != "_text"]

    def scan(batches):
        for batch in batches:
            numbers = [describe(text.as_py() or "", sent.value) for text in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(numbers, pa.list_(pa.float64()))], [*others, "_numbers"])

    types = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.mapInArrow(scan, f"{types}, _numbers array<double>").withColumn("_numbers", array_to_vector("_numbers"))


def learn_words(texts: DataFrame) -> dict[str, bool]:
    """The words that toxic texts have surely more often than others, from rows of (_text, toxic).

    A word counts once per text. Its log-odds are lowered by two standard errors, so that rare words
    and chance don't make the lists.
    """

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("_text"), batch.column("toxic").to_pylist()):
                seen.update((word, toxic) for word in set(_WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in seen], "toxic": pa.array([t for _, t in seen], pa.int32()), "n": pa.array(seen.values(), pa.int64())})

    sizes = dict(texts.groupBy("toxic").count().collect())
    counted = texts.select("_text", "toxic").mapInArrow(count, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")
    )
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / (sizes.get(1, 0) + 1)) - F.log(good / (sizes.get(0, 0) + 1)) - 2 * F.sqrt(1 / bad + 1 / good)
    listed = counted.where(F.col("bad") >= LEAST_TEXTS).select("word", odds.alias("odds")).where(F.col("odds") >= MILD)
    return {r["word"]: r["odds"] >= STRONG for r in listed.orderBy(F.desc("odds"), "word").limit(LISTED_WORDS).collect()}


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks as toxic (1) or not (0), at most about ``TRAINING_TEXTS``.

    Three quarters of them train the trees, the others the calibration. Other labels are ignored; a text
    with several labels counts once for each. Where one of the two labels is missing, nothing is learned
    and every text later gets the share of toxic ones.
    """
    marked = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("toxic")).where("_id is not null and toxic in (0, 1)")
    share = min(1.0, TRAINING_TEXTS / max(1, marked.count()))
    # At most about TRAINING_TEXTS ids, so they fit in every task.
    chosen = marked.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    key = F.col(id_column)
    texts = materialize(
        documents.select(key.alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")
        .select("_text", "toxic", (F.pmod(F.xxhash64(F.lit("fold"), "_id"), F.lit(4)) == 0).alias("calibrates"))
    )
    known = dict(texts.groupBy("toxic").count().collect())
    toxic = known.get(1, 0) / max(1, sum(known.values()))
    if len(known) < 2:
        return ToxicityModel(toxic, {})
    words = learn_words(texts)
    rows = materialize(_described(texts, words).withColumn("toxic", F.col("toxic").cast("double")))
    trees = GBTClassifier(featuresCol="_numbers", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    fitted = trees.fit(rows.where("not calibrates"))
    judged = fitted.transform(rows.where("calibrates")).select("toxic", _chance().alias("_chance"))
    if judged.isEmpty():
        return ToxicityModel(toxic, {})
    return ToxicityModel(toxic, words, fitted, IsotonicRegression(featuresCol="_chance", labelCol="toxic", predictionCol="score").fit(judged))


def _chance() -> Column:
    return vector_to_array("probability")[1]


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The chance that each whole text is toxic, as ``score`` from 0 to 1.

    Returns id and score, one row per row of ``documents``; ``keep`` adds columns of ``documents`` under
    new names. NULL counts as an empty text; repeated rows are scored each; an empty table gives no rows.
    """
    keep = keep or {}
    texts = documents.select(F.col(id_column).alias("_id"), *(c.alias(n) for n, c in keep.items()), F.col(text_column).alias("_text"))
    names = [F.col("_id").alias(id_column), *keep]
    if model.trees is None:
        return texts.select(*names, F.lit(model.share).alias("score"))
    judged = model.trees.transform(_described(texts, model.words)).withColumn("_chance", _chance())
    return model.calibration.transform(judged).select(*names, "score")
