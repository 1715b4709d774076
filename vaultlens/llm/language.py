"""Tell the language of texts with a small convolutional network over their bytes.

Filters two, three and four bytes wide slide over windows of fixed length; the maximum of
each filter in a window feeds a softmax over the languages. The network is trained in NumPy on
labelled texts, and a text gets the mean of its windows' probabilities, weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.llm.words import text_blocks
from vaultlens.sources.workspace import materialize

WINDOW = 256
FILTERS = 8  # of each width
UNKNOWN = "und"

# Training reads at most this many texts of each language, and so many windows of each.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 2


def _codes() -> np.ndarray:
    """128 codes for bytes: 0 for what is no letter, 1-26 for a-z and A-Z, 27-90 for the inner
    and 91-122 for the first bytes of characters beyond ASCII."""
    codes = np.zeros(256, np.uint8)
    codes[0x61:0x7B] = codes[0x41:0x5B] = np.arange(1, 27)
    codes[0x80:0xC0] = np.arange(27, 91)
    codes[0xC0:] = np.repeat(np.arange(91, 123), 2)
    return codes


_CODES = _codes()


@dataclass(frozen=True)
class LanguageModel:
    """``filters[width][i]`` has the weight of each code at place i of a filter, as codes x filters."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What a pair of bytes adds to all filters that begin with it, and to those that begin two bytes before it."""
        two, three, four = self.filters
        first = [t[0][:, None] + t[1][None] for t in (two, three, four)]
        after = [np.zeros_like(first[0]), three[2][:, None] + np.zeros_like(three[2])[None], four[2][:, None] + four[3][None]]
        return tuple(np.concatenate(t, 2).reshape(128 * 128, -1).astype(np.float32) for t in (first, after))


def _padded(windows: list[bytes]) -> np.ndarray:
    codes = np.zeros((len(windows), WINDOW + 3), np.uint8)
    for row, window in zip(codes, windows):
        row[: min(len(window), WINDOW)] = _CODES[np.frombuffer(window[:WINDOW], np.uint8)]
    return codes


def train(windows: list[bytes], labels: list[str], epochs: int = 10, seed: int = 5) -> LanguageModel:
    """Fit the network by Adam on windows of text of ``WINDOW`` bytes at most.

    Half of the windows are cut short at random, so that short texts are learned too.
    """
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    target = np.searchsorted(languages, labels)
    short = rng.random(len(windows)) < 0.5
    codes = _padded([w[: int(rng.integers(8, WINDOW))] if cut else w for w, cut in zip(windows, short)])
    filters = [rng.normal(0, 0.3, (width, 128, FILTERS)).astype(np.float32) for width in (2, 3, 4)]
    for table in filters:
        table[:, 0] = 0
    weights = rng.normal(0, 0.3, (3 * FILTERS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    parameters = [*filters, weights, bias]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    # A language counts alike however many windows it has.
    share = (len(target) / len(languages) / np.bincount(target, minlength=len(languages)))[target].astype(np.float32)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            x, step = codes[batch], step + 1
            pooled, places = [], []
            for table in filters:
                score = sum(table[i][x[:, i : i + WINDOW]] for i in range(len(table)))
                places.append(score.argmax(1))
                pooled.append(np.take_along_axis(score, places[-1][:, None], 1)[:, 0])
            features = np.concatenate(pooled, 1)
            active = np.maximum(features, 0)
            logits = active @ weights + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(batch)), target[batch]] -= 1
            error *= share[batch][:, None] / len(batch)
            back = (error @ weights.T) * (features > 0)
            gradients = []
            for k, table in enumerate(filters):
                gradient, part = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                for i in range(len(table)):
                    seen = np.take_along_axis(x, places[k] + i, 1)
                    np.add.at(gradient[i], (seen, np.arange(FILTERS)[None]), part)
                gradients.append(gradient)
            gradients += [active.T @ error, error.sum(0)]
            for p, g, m, s in zip(parameters, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, tuple(filters), weights, bias)


def window_probabilities(model: LanguageModel, tables: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Probability of each language for each row of ``WINDOW`` codes."""
    first, after = tables
    pooled = np.empty((len(codes), first.shape[1]), np.float32)
    for i in range(0, len(codes), 64):
        part = np.zeros((min(64, len(codes) - i), WINDOW + 3), np.uint16)
        part[:, :WINDOW] = codes[i : i + 64]
        pairs = part[:, :-1] * np.uint16(128) + part[:, 1:]
        pooled[i : i + 64] = (first[pairs[:, :WINDOW]] + after[pairs[:, 2:]]).max(1)
    logits = np.maximum(pooled, 0) @ model.weights + model.bias
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def learn_languages(documents: DataFrame, text_column: str = "text", language_column: str = "lang", key_column: str = "doc_id") -> LanguageModel | None:
    """Train on labelled texts: at most ``TEXTS_PER_LANGUAGE`` of each language, those whose keys
    have the smallest hashes, with ``WINDOWS_PER_TEXT`` windows spread evenly over each.

    Returns None where no row has both a text and a language.
    """
    labelled = documents.select(F.xxhash64(key_column).alias("key"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("language is not null and text is not null")
    # Only texts with a hash so small that twice as many are expected are put in order, however common a language is.
    share = F.least(F.lit(1.0), 2 * TEXTS_PER_LANGUAGE / F.col("n"))
    # The counts are stored, so that Spark knows how few they are and doesn't deal the texts by language to join them.
    sizes = materialize(labelled.groupBy("language").agg(F.count("*").alias("n")))
    likely = labelled.select("key", "language").join(sizes, "language").where(F.col("key").cast("double") <= 2.0**64 * share - 2.0**63)
    first = Window.partitionBy("language").orderBy("key")
    chosen = likely.withColumn("place", F.row_number().over(first)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    gap = F.greatest(F.lit(WINDOW), F.length("text") / WINDOWS_PER_TEXT)
    cut = F.filter(F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)), lambda i: F.col("text").substr((i * gap).cast("int") + 1, F.lit(WINDOW))), lambda w: w != "")
    rows = labelled.join(F.broadcast(chosen.select("key", "language").distinct()), ["key", "language"]).select("key", "language", F.explode(cut).alias("window")).collect()
    if not rows:
        return None
    rows.sort()
    return train([r["window"].encode("utf-8", "replace") for r in rows], [r["language"] for r in rows])


def identify(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text", keep: dict[str, Column] | None = None, keep_text: bool = False) -> DataFrame:
    """The language of every whole text, with its probability as ``score``.

    Returns id, lang_pred and score, one row per row of ``documents``; ``keep`` adds columns of
    ``documents`` under new names, ``keep_text`` the text itself. Texts without a letter, NULL and every text without a model get
    ``und`` and score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    keep = keep or {}
    names_kept = ["_id", *keep, *(["_text"] if keep_text else [])]

    def predict(batches):
        model = sent.value
        tables = model and model.tables()
        for rows, data, offsets in text_blocks(batches, "_text"):
            names, scores = [None] * rows.num_rows, np.zeros(rows.num_rows)
            if model:
                codes = _CODES[data]
                lengths = np.diff(offsets)
                counts = -(-lengths // WINDOW)
                ends = np.cumsum(counts)
                padded = np.zeros((int(ends[-1]), WINDOW), np.uint8)
                place = np.arange(len(data)) + np.repeat((ends - counts) * WINDOW - offsets[:-1], lengths)
                padded.reshape(-1)[place] = codes
                letters = (padded > 0).sum(1)
                weighted = window_probabilities(model, tables, padded) * letters[:, None]
                total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(weighted, 0, dtype=np.float64)])
                votes = total[ends] - total[ends - counts]
                best, weight = votes.argmax(1), votes.sum(1)
                plain = np.concatenate([[0], np.cumsum((codes > 0) & (codes < 27))])
                certain = plain[offsets[1:]] > plain[offsets[:-1]]
                for i in np.flatnonzero(lengths).tolist():
                    if certain[i] or any(map(str.isalpha, rows.column("_text")[i].as_py())):
                        names[i] = model.languages[best[i]]
                        scores[i] = min(1.0, votes[i, best[i]] / weight[i])
            arrays = [pa.array([n or UNKNOWN for n in names], pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in names_kept] + arrays, [*names_kept, "lang_pred", "score"])

    source = documents.select(F.col(id_column).alias("_id"), *(c.alias(n) for n, c in keep.items()), F.col(text_column).alias("_text"))
    types = ", ".join(f"`{n}` {source.schema[n].dataType.simpleString()}" for n in names_kept)
    return source.mapInArrow(predict, f"{types}, lang_pred string, score double").withColumnsRenamed({"_id": id_column, "_text": text_column})
