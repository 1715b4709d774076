"""Texts as NumPy byte arrays: blocks of an Arrow column, their words and word hashes.

Tasks get texts in Arrow batches. These helpers look at the UTF-8 bytes of many texts at
once, so no Python loop runs over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows with their texts' bytes: (rows, bytes, offsets of each text).

    A block holds about ``block_bytes``; a longer text is a block of its own. NULL counts as
    an empty text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: (start byte, length in bytes, index of each text's first word).

    The last array has one more entry, the number of words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text's first byte begins a word even where the text before it ends in one.
    begins[offsets] = inside[1:][offsets]
    ends[offsets] = inside[:-1][offsets]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) - starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes in every task."""
    eights = sliding_eights(data)
    hashes = mixed(lengths.astype(np.uint64))
    rest, place, left = np.arange(len(starts)), starts, lengths
    while len(rest):
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        hashes[rest] = mixed(hashes[rest] * _BASE + ((eights[place] << unused) >> unused))
        more = left > 8
        rest, place, left = rest[more], place[more] + 8, left[more] - 8
    return hashes


def sliding_eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number, zeros past the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes (order matters); empty below ``n``."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * _BASE + words[i : i + len(total)]
    return mixed(total)
