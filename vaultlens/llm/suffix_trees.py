"""Remove passages of words that occurred earlier in a corpus, with suffix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.llm.repeats import Units, binaries, counts_between, covered, mark_repeats
from vaultlens.llm.words import SPACES, find_words, hash_runs, hash_words, text_blocks

LENGTH = 20
_GRAM = 4

# Suffixes whose subtree is built at one time.
GROUP_SUFFIXES = 500_000


def equal_windows(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the windows of ``LENGTH`` words at ``starts``; equal windows get equal numbers.

    Suffixes are split by their first words until each group fits in memory; prefixes are as long
    as that takes. Each group's subtree then grows by one word per level. A suffix alone in its node
    is a leaf; inner nodes ``LENGTH`` words deep are the repeats.
    """
    number = np.full(len(starts), -1, np.int64)
    used = 0
    groups = [(np.arange(len(starts)), 0)]
    while groups:
        group, depth = groups.pop()
        if len(group) > GROUP_SUFFIXES and depth < LENGTH:
            order = np.argsort(words[starts[group] + depth], kind="stable")
            group = group[order]
            cuts = np.flatnonzero(np.diff(words[starts[group] + depth])) + 1
            # Small neighbours stay together and are told apart by this word again.
            sizes = np.diff(np.concatenate([[0], cuts, [len(group)]]))
            first = 0
            for size, end in zip(sizes.tolist(), np.cumsum(sizes).tolist()):
                if size > GROUP_SUFFIXES:
                    if end - size > first:
                        groups.append((group[first : end - size], depth))
                    groups.append((group[end - size : end], depth + 1))
                    first = end
                elif end - first > GROUP_SUFFIXES:
                    groups.append((group[first : end - size], depth))
                    first = end - size
            if first < len(group):
                groups.append((group[first:], depth))
            continue
        node = np.zeros(len(group), np.int64)
        for level in range(depth, LENGTH):
            following = words[starts[group] + level]
            order = np.lexsort((following, node))
            group, node, following = group[order], node[order], following[order]
            new = np.ones(len(group), bool)
            new[1:] = (node[1:] != node[:-1]) | (following[1:] != following[:-1])
            leaf = new & np.append(new[1:], True)
            number[group[leaf]] = used + np.arange(np.count_nonzero(leaf))
            used += int(np.count_nonzero(leaf))
            group, node = group[~leaf], np.cumsum(new)[~leaf]
            if not len(group):
                break
        if len(group):
            _, repeat = np.unique(node, return_inverse=True)
            number[group] = used + repeat
            used += int(repeat.max()) + 1
    return number


def _split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths, of_text = find_words(data, offsets, SPACES)
    return hash_words(data, starts, lengths), of_text


WORDS = Units(LENGTH, _GRAM, _split_words, lambda words: hash_runs(words, _GRAM))


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words of passages of ``LENGTH`` words that occurred earlier.

    Earlier means in a smaller id, or further up in the same text; passages are judged on the input.
    Words are runs without white space, unchanged. Returns id, n_words, n_removed and kept (the
    other words joined by single spaces), one row per row of ``documents``. NULL has no words.
    Repeated rows are one document, and each gets its result.
    Ids are whole numbers; rows without an id are left out.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where("id is not null")

    def remove(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, lengths, bounds = find_words(data, offsets, SPACES)
            stay = ~covered(bounds, LENGTH, rows.column("marks"))
            total, kept = np.diff(bounds), counts_between(stay, bounds)
            starts, lengths = starts[stay], lengths[stay]
            # A space follows each word but a text's last.
            ends = np.cumsum(kept)
            sizes = lengths + 1
            sizes[ends[kept > 0] - 1] -= 1
            stops = np.cumsum(sizes)
            within = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - sizes, sizes)
            place = np.repeat(starts, sizes) + within
            letters = np.where(within < np.repeat(lengths, sizes), data[np.minimum(place, len(data) - 1)], 0x20).astype(np.uint8) if len(stops) else data[:0]
            text = binaries(letters, np.diff(np.concatenate([[0], stops])[np.concatenate([[0], ends])])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(total), pa.array(total - kept), text], ["id", "n_words", "n_removed", "kept"])

    marked = mark_repeats(source, WORDS, equal_windows, keep_first=True)
    return marked.mapInArrow(remove, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
