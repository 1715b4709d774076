"""Remove long byte strings that occur more than once in a corpus, with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.llm.repeats import Units, binaries, counts_between, covered, mark_repeats
from vaultlens.llm.words import mixed, sliding_eights, text_blocks

LENGTH = 200
_GRAM = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of a byte array: the starts of its suffixes in sorted order.

    Larsson and Sadakane's refinement: sort by the first eight bytes, then double the sorted depth
    by the ranks of the suffixes further on, each time only within groups that are still equal.
    A group and a rank share one 64-bit sort key, so ``text`` must be shorter than 2**30.
    """
    first = sliding_eights(text).byteswap()
    order = np.argsort(first)
    new = np.ones(len(text), bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    # Past the end comes a group before all others; zeros padded the last suffixes until here.
    rank = np.full(len(text) + 8, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    depth = 8
    while len(places := np.flatnonzero(~(new & np.append(new[1:], True)))):
        suffixes = order[places]
        group, further = rank[suffixes], rank[np.minimum(suffixes + depth, len(text) + 7)]
        further = np.where(suffixes + depth <= len(text), further, len(text) - suffixes - depth)
        both = (group << 32) + further + len(text) + 8
        inner = np.argsort(both)
        suffixes, both = suffixes[inner], both[inner]
        order[places] = suffixes
        starts = np.ones(len(suffixes), bool)
        starts[1:] = both[1:] != both[:-1]
        new[places] = starts
        rank[suffixes] = places[np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))]
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """Common prefix, up to ``most``, of each suffix with the one before it in ``order``.

    Kasai's rule: the next suffix of a string shares at least one byte less than this one did.
    All strings (which end at ``ends``) are followed side by side.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int64)
    at = np.concatenate([[0], ends[:-1]])
    length = np.zeros(len(ends), np.int64)
    stop = ends
    padded = np.append(text, 0)
    while len(at):
        other = before[at]
        here, there = at + length, other + length
        longer = (other >= 0) & (length < most) & (here < len(text)) & (there < len(text))
        longer &= padded[np.minimum(here, len(text))] == padded[np.minimum(there, len(text))]
        length += longer
        over = ~longer
        shared[at[over]] = length[over]
        at = at + over
        length = np.where(over, np.maximum(length - 1, 0), length)
        left = at < stop
        if not left.all():
            at, length, stop = at[left], length[left], stop[left]
    return shared


def equal_windows(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the windows of ``LENGTH`` bytes at ``starts``; equal windows get equal numbers."""
    order = suffix_order(text)
    shared = common_prefixes(text, order, np.unique(ends), LENGTH)
    number = np.empty(len(text), np.int64)
    number[order] = np.cumsum(shared[order] < LENGTH) - 1
    return number[starts]


def _byte_grams(data: np.ndarray) -> np.ndarray:
    if len(data) < _GRAM:
        return np.zeros(0, np.uint64)
    eights = sliding_eights(data)[: len(data) - 7]
    return mixed(eights[:-8] * np.uint64(0x9E3779B97F4A7C15) + eights[8:])


BYTES = Units(LENGTH, _GRAM, lambda data, offsets: (data, offsets), _byte_grams)


def remove_repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the bytes that lie in a string of ``LENGTH`` bytes found elsewhere too.

    Strings are compared as UTF-8 within texts, overlaps and the same text included, and judged on
    the input. Returns id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (binary), one
    row per row of ``documents``. NULL counts as empty; repeated rows are copies of each other, so
    long ones lose everything. Ids are whole numbers; rows without an id are left out.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where("id is not null")

    def remove(batches):
        for rows, data, offsets in text_blocks(batches):
            gone = covered(offsets, LENGTH, rows.column("marks"))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            begins[heads] = gone[heads]
            size, removed = np.diff(offsets), counts_between(gone, offsets)
            arrays = [*map(pa.array, (size, removed, counts_between(begins, offsets))), binaries(data[~gone], size - removed)]
            yield pa.RecordBatch.from_arrays([rows.column("id"), *arrays], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = mark_repeats(source, BYTES, equal_windows, keep_first=False)
    cleaned = marked.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumnRenamed("id", id_column)
