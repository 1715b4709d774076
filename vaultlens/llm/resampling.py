"""Draw the documents that look most like a target collection.

Every run of one to three words is a feature, counted in a bucket of its CRC. A bucket that is more common
in the target than in the corpus speaks for a document, a rarer one against it; random noise added to the
sum makes the highest scores a weighted draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.operators.ordering import with_position
from vaultlens.sources.workspace import materialize

LONGEST = 3
BUCKETS = 10_000
LEAST_WORDS = 20

# Words are ASCII letters and digits and everything beyond ASCII; A-Z count as a-z, the rest as a space.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def run_pattern(longest: int) -> bytes:
    """Matches at every word the run of ``longest`` words that begins there; its groups are the shorter runs."""
    run = rb"[^ ]++"
    for _ in range(longest - 1):
        run = rb"(" + run + rb")(?: [^ ]++)?+"
    return rb"(?<![^ ])" + run + rb"(?![^ ])"


def scan_runs(text: bytes, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each run of up to ``longest`` words."""
    import regex

    line = b" ".join(text.translate(_PLAIN).split())
    found = regex.compile(run_pattern(longest)).finditer(line, overlapped=True)
    runs = map(itemgetter(*range(longest)), found) if longest > 1 else ((m[0],) for m in found)
    sums = np.fromiter(map(crc32, chain.from_iterable(runs)), np.uint32).reshape(-1, longest)
    words = len(sums)
    # The last words begin fewer runs: there the longer groups repeat shorter ones.
    whole = np.arange(words)[:, None] + np.arange(longest, 0, -1) <= words
    return words, (sums[whole] % buckets).astype(np.uint32)


def bucketed(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Rows of (id, text) as id, n_words, n_features and the features' buckets, two bytes each."""
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")

    def scan(batches):
        for batch in batches:
            counts, features, sizes = [], [], []
            for text in batch.column("text"):
                words, found = scan_runs((text.as_py() or "").encode("utf-8", "replace"), longest, buckets)
                counts.append(words)
                sizes.append(len(found))
                features.append(found.astype("<u2").tobytes())
            arrays = [pa.array(counts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(features, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "n_words", "n_features", "features"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {id_type}, n_words long, n_features long, features binary")


def _places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), "<u2") if value.is_valid else np.zeros(0, "<u2") for value in batch.column("features"))


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows lie in each bucket."""

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(np.concatenate([np.zeros(0, "<u2"), *_places(batch)]), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    found = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def draw_like(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 5,
    seed: int = 42,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, likelier the more they read like ``target``.

    Returns one row per row of ``documents``: id, n_features, weight (the sum of the features' gains),
    score (weight plus noise fixed by ``seed`` and id) and rank (1 for the highest score; NULL when not
    drawn). Ties go to the smaller id, rows without an id last. NULL and empty texts have no features and
    weight 0; they aren't drawn unless ``least_words`` is 0. Repeated rows are separate documents with
    equal scores. With an empty target only the corpus counts; an empty table gives no rows.
    """
    stored = materialize(bucketed(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), longest, buckets))
    wanted = bucketed(target.select(F.lit(0).alias("id"), F.col(text_column).alias("text")), longest, buckets)
    sent = documents.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(stored, buckets), bucket_counts(wanted, buckets)))

    def weigh(batches):
        for batch in batches:
            weights = pa.array([int(sent.value[places].sum()) for places in _places(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "n_words", "n_features")), weights], ["id", "n_words", "n_features", "weight"])

    id_type = stored.schema["id"].dataType.simpleString()
    weighed = stored.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    drawn_number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_number.cast("double") + 0.5) / 4294967296)))
    long_enough = F.col("n_words") >= least_words
    ordered = with_position(
        weighed.withColumn("score", F.col("weight") + noise),
        [long_enough.desc(), F.desc("score"), F.asc_nulls_last("id")], "rank", "long",
    )
    size = stored.where(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") <= size, F.col("rank"))
    return ordered.select(F.col("id").alias(id_column), "n_features", "weight", "score", rank.alias("rank"))
