"""Pack documents into as few training sequences as possible, without cutting short ones.

Sequences are planned from the number of pieces of each length alone: exact complements
first (one, two or three pieces whose lengths sum to what is left of a sequence), then the
best fit. That plan has at most a few entries per length however large the corpus is, so the
driver makes it, and tasks look up the place of each piece.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.llm.words import LOWER, SPACES, find_words, hash_words, text_blocks
from vaultlens.sources.workspace import materialize

CAPACITY = 2048
END_OF_TEXT = 0

# Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000


_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def _kinds() -> np.ndarray:
    """0 white space, 1 letter, 2 digit, 3 apostrophe, 4 other ASCII, 5 part of another character."""
    kinds = np.full(256, 4, np.uint8)
    kinds[SPACES], kinds[0x80:] = 0, 5
    kinds[0x41:0x5B] = kinds[0x61:0x7B] = 1
    kinds[0x30:0x3A], kinds[0x27] = 2, 3
    return kinds


_KINDS = _kinds()

# Between which kinds (before, after) a word can be cut without changing its ids. An apostrophe
# stays with the letters after it, because contractions such as 's are tokens.
_CUTS = np.zeros((6, 6), bool)
for _before, _after in ((1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (3, 2), (4, 1), (4, 2)):
    _CUTS[_before, _after] = True
_CUTS = _CUTS.ravel()


class WordTokenizer:
    """Ids of whole blocks of texts, for a lower-casing BPE tokenizer over words.

    The tokenizer must never join letters, digits, punctuation or words across white space.
    Each different word is encoded once and then looked up by its hash.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._written = str.maketrans({c: split(c)[0][0] for c in map(chr, range(0x61, 0x100)) if c.isalpha() and c.islower() and c not in "ªµº"})
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # sorted
        self._first = np.zeros(0, np.int64)  # where the ids of each word begin in _ids
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_word(self, word: str) -> list[int]:
        """Words of Western European letters alone need no normalizing but lower case."""
        if _PLAIN_WORD(word):
            return [token.id for token in self._tokenizer.model.tokenize(word.lower().translate(self._written))]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self._encode_word(word) for word in words]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(count.sum()))])
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self._hashes = merged[order]
        self._first = np.concatenate([self._first, first])[order]
        self._count = np.concatenate([self._count, count])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts of a block, where the ids of each text begin, with the end)."""
        starts, lengths, of_text = find_words(data, offsets, SPACES)
        if b"<|" not in data.tobytes():  # else whole words, so that special tokens stay whole
            data = LOWER[data]
            kinds = _KINDS[data]
            cuts = np.zeros(len(data) + 1, bool)
            cuts[1:-1] = _CUTS[kinds[:-1] * np.uint8(6) + kinds[1:]]
            cuts[offsets] = False
            cuts = np.flatnonzero(cuts)
            ends = np.sort(np.concatenate([starts + lengths, cuts]))
            starts = np.sort(np.concatenate([starts, cuts]))
            lengths, of_text = ends - starts, np.searchsorted(starts, offsets)
        hashes, first_at, word = np.unique(hash_words(data, starts, lengths), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == hashes[known]
        if not known.all():
            new = first_at[~known]
            text = data.tobytes()
            self._learn(
                hashes[~known],
                [text[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), (starts + lengths)[new].tolist())],
            )
            at = np.searchsorted(self._hashes, hashes)
        count, first = self._count[at][word], self._first[at][word]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[of_text]


def token_pieces(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document, ended by id 0 and cut where longer than ``capacity``.

    ``definition`` is the JSON text of a tokenizer that never joins words across white space.
    Returns one row per piece: id, piece (from 0), start (ids of the document before it),
    length and ids_crc32 (of the little-endian 32-bit ids). NULL and empty texts are one piece
    with the end id alone. Repeated rows are documents of their own.
    """
    sent = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches):
        tokenizer = WordTokenizer(sent.value)  # for one task, so that its words are forgotten with it
        for rows, data, offsets in text_blocks(batches):
            ids, bounds = tokenizer.encode(data, offsets)
            total = np.diff(bounds) + 1
            pieces = -(-total // capacity)
            document = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(total[document] - piece * capacity, capacity)
            with_ends = np.insert(ids, bounds[1:], END_OF_TEXT).astype("<u4").tobytes()
            begin = (bounds[:-1] + np.arange(len(total)))[document] + piece * capacity
            checks = [zlib.crc32(with_ends[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(document)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array(length),
                    pa.array(checks, pa.int64()),
                ],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_column)


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths go together, as (lengths of one sequence, number of such sequences).

    ``pieces`` has the number of pieces of each length. The longest piece left opens a
    sequence; one, two or three pieces that fill it exactly are taken where the counts allow,
    else the longest piece that fits, and so on. Each entry is used as often as its counts
    last, so the plan's size depends on ``capacity`` alone.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.items():
        left[length] = count

    def pair(gap: int) -> tuple[int, ...]:
        """Two lengths that sum to ``gap``, the longest first."""
        half = gap // 2
        if not half:
            return ()
        fits = (left[1 : half + 1] > 0) & (left[gap - half : gap][::-1] > 0)
        if 2 * half == gap:
            fits[-1] = left[half] > 1
        low = int(fits.argmax()) + 1
        return (gap - low, low) if fits[low - 1] else ()

    def exactly(gap: int) -> tuple[int, ...]:
        if left[gap]:
            return (gap,)
        if found := pair(gap):
            return found
        for third in np.flatnonzero(left[: gap - 1])[::-1].tolist():
            left[third] -= 1
            found = pair(gap - third)
            left[third] += 1
            if found:
                return (third, *found)
        return ()

    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            sequence = [longest]
            left[longest] -= 1
            gap = capacity - longest
            while gap:
                fill = exactly(gap) or tuple(np.flatnonzero(left[: gap + 1])[-1:].tolist())
                if not fill:
                    break
                for length in fill:
                    left[length] -= 1
                sequence += fill
                gap -= sum(fill)
            used = Counter(sequence)
            again = min(int(left[length]) // times for length, times in used.items())
            for length, times in used.items():
                left[length] -= again * times
            plan.append((tuple(sequence), 1 + again))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a sequence and a place in it: sequence_id and offset, gapless from 0.

    ``pieces`` has a column ``length`` of 1 to ``capacity``, and is read three times, so pass
    a stored table. Its other columns are kept. Pieces of one length are numbered in groups,
    so that a very common length is spread over many tasks.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = pieces.columns
    others = [F.xxhash64(c) for c in columns]
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64(*others), F.lit(groups)).cast("int"))
    counts = spread.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    numbered = (
        spread.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*others)) - 1)
        .join(begins, ["length", "_group"])
        .select(*columns, (F.col("_begin") + F.col("_rank")).alias("_number"))
    )

    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = []  # length, first number of the pieces that go here, their first sequence, offset
    used, sequences = Counter(), 0
    for sequence, times in plan_sequences(lengths, capacity):
        offset = 0
        for length in sequence:
            places.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    of_length = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def place(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            row = np.zeros(len(length), np.int64)
            for value in np.unique(length).tolist():
                rows, first, last = np.flatnonzero(length == value), of_length[value], of_length[value + 1]
                row[rows] = first + np.searchsorted(table[first:last, 1], number[rows], "right") - 1
            arrays = [batch.column(c) for c in columns]
            arrays += [pa.array(table[row, 2] + number - table[row, 1]), pa.array(table[row, 3])]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    types = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInArrow(place, f"{types}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    The texts are tokenized once; the pieces, without their ids, are then stored and packed.
    An empty table gives an empty result.
    """
    return pack(materialize(token_pieces(documents, definition, id_column, text_column, capacity)), capacity)
