"""Find benchmark questions and answers inside training documents.

All windows of words of all benchmark items go into an Aho-Corasick automaton, which reads
each normalized document once however many items there are. Only a benchmark whose automaton would
not fit in a task is read with several.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vaultlens.sources.workspace import materialize

WINDOW_WORDS = 13

# Characters of all windows in one automaton, which takes some forty bytes of memory for each.
PART_CHARACTERS = 4_000_000

# Words are ASCII letters and digits and everything beyond ASCII; A-Z count as a-z.
_NORMAL = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _line(words: list[bytes]) -> str:
    """Words between single spaces; one character stands for each byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows of rows of (item, text): line (the window's text), size (its words) and the items that contain it.

    An item shorter than a window is one window; an item without words has none.
    """

    def cut(batches):
        for batch in batches:
            rows = {"line": [], "size": [], "item": []}
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = normal_words(text)
                size = min(window, len(words))
                lines = {_line(words[i : i + size]) for i in range(len(words) - size + 1 if words else 0)}
                rows["line"] += lines
                rows["size"] += [size] * len(lines)
                rows["item"] += [item] * len(lines)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("line", pa.string()), ("size", pa.int32()), ("item", pa.string())]))

    return items.mapInArrow(cut, "line string, size int, item string").groupBy("line", "size").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _automaton(windows: list[Row]) -> object:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for line, size, items in windows:
        automaton.add_word(line, (size, items))
    automaton.make_automaton()
    return automaton


def merged_runs(runs: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Runs of words as (first, end, start, stop), where start and stop are the same places in characters.

    Runs that meet or overlap become one; the result is in order.
    """
    merged: list[tuple[int, ...]] = []
    for run in sorted(runs):
        if merged and run[0] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(run[1], merged[-1][1]), merged[-1][2], max(run[3], merged[-1][3]))
        else:
            merged.append(run)
    return merged


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    keep_text: bool = False,
) -> DataFrame:
    """Words of each document that lie in a window of ``window`` words of a benchmark item.

    Returns one row per row of ``documents``: id, n_words, n_hit (words inside an occurring
    window), items (sorted ids, as text, of the items with occurring windows) and spans (runs of
    hit words as start and end, in characters of the original text); ``keep_text`` adds the text
    itself. NULL and empty texts have no words; an empty benchmark hits nothing; items without an id
    are ignored; repeated rows give repeated results.

    The automaton of a large benchmark is made in parts of about ``PART_CHARACTERS``. Each part reads the
    documents once, and what they find in a document is merged.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where("item is not null")
    windows = materialize(benchmark_windows(items, window))
    parts = 1 + (windows.agg(F.sum(F.length("line"))).first()[0] or 0) // PART_CHARACTERS
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if parts == 1:
        found = _scan(texts, windows.collect(), ["id", "text"] if keep_text else ["id"])
    else:
        rows = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
        part = F.pmod(F.xxhash64("line"), F.lit(parts))
        scans = [materialize(_scan(rows, windows.where(part == i).collect(), ["row"], every_row=i == 0)) for i in range(parts)]
        together = reduce(DataFrame.union, scans).groupBy("row").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("runs")).alias("runs")
        )
        found = rows.join(_merged(together), "row")
    size = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    spans = F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["stop"].alias("end")))
    kept = [F.col("text").alias(text_column)] if keep_text else []
    return found.select(F.col("id").alias(id_column), *kept, "n_words", size.alias("n_hit"), "items", spans.alias("spans"))


_FOUND = "n_words long, items array<string>, runs array<struct<first:int,end:int,start:int,stop:int>>"
_FOUND_TYPES = (
    pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "end", "start", "stop")])),
)


def _batch(kept: dict[str, pa.Array], results: list[tuple]) -> pa.RecordBatch:
    """The kept columns with the number of words, items and runs of each row."""
    words, items, runs = zip(*results) if results else ((), (), ())
    runs = [[dict(zip(("first", "end", "start", "stop"), run)) for run in found] for found in runs]
    arrays = [pa.array(values, kind) for values, kind in zip((words, items, runs), _FOUND_TYPES)]
    return pa.RecordBatch.from_arrays([*kept.values(), *arrays], [*kept, "n_words", "items", "runs"])


def _scan(texts: DataFrame, windows: list[Row], keep: list[str], every_row: bool = True) -> DataFrame:
    """Read each text once with the automaton of some windows; without ``every_row`` only hit texts come out."""
    sent = texts.sparkSession.sparkContext.broadcast([tuple(w) for w in windows])

    def look(text: str | None, automaton) -> tuple[int, list[str], list[tuple[int, ...]]]:
        words = normal_words(text)
        line, runs, found = _line(words), [], set()
        seen = at = 0
        for end, (size, names) in automaton.iter(line) if automaton and words else ():
            seen, at = seen + line.count(" ", at, end), end
            found.update(names)
            first = seen - size  # the words before the window
            if runs and first <= runs[-1][1]:
                # A longer window can end after shorter ones that began later.
                while len(runs) > 1 and first <= runs[-2][1]:
                    runs.pop()
                runs[-1] = (min(first, runs[-1][0]), seen)
            else:
                runs.append((first, seen))
        if runs:
            places = [m.span() for m in _WORD.finditer(text)]
            runs = [(a, b, places[a][0], places[b - 1][1]) for a, b in runs]
        return len(words), sorted(found), runs

    def scan(batches):
        automaton = _automaton(sent.value) if sent.value else None
        for batch in batches:
            results = [look(text.as_py(), automaton) for text in batch.column("text")]
            if not every_row:
                hit = [i for i, result in enumerate(results) if result[2]]
                batch, results = batch.take(pa.array(hit, pa.int64())), [results[i] for i in hit]
            yield _batch({name: batch.column(name) for name in keep}, results)

    types = ", ".join(f"{name} {texts.schema[name].dataType.simpleString()}" for name in keep)
    return texts.mapInArrow(scan, f"{types}, {_FOUND}")


def _merged(together: DataFrame) -> DataFrame:
    """Each row's items without repeats and its runs merged."""

    def merge(batches):
        for batch in batches:
            runs = [merged_runs(tuple(run.values()) for run in found) for found in batch.column("runs").to_pylist()]
            items = [sorted(set(names)) for names in batch.column("items").to_pylist()]
            yield _batch({"row": batch.column("row")}, list(zip(batch.column("n_words").to_pylist(), items, runs)))

    return together.mapInArrow(merge, f"row long, {_FOUND}")


def contaminated(share_of_words: float = 0.05):
    """Condition on :func:`find_benchmark`'s columns: at least that share of words is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share_of_words) >= F.col("n_words"))
