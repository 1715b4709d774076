"""Group documents whose word shingles are nearly the same.

Circulant MinHash gives every document its signature from two permutations of the hash
space: one applied to the shingles, one applied again after each circular shift by one. Bands of
the signature bring candidates together, and full shingle sets decide every link.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.llm.graph import components
from vaultlens.llm.words import LOWER, SPACES, find_words, hash_runs, hash_words, mixed, text_blocks
from vaultlens.sources.workspace import materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

# Coordinates in a band, and the chance that a pair just at the least similarity shares no band.
BAND_ROWS = 5
MISS_CHANCE = 1e-6

# Shingles of a block; a task compares one block or two. Larger groups of candidates are split.
BLOCK_SHINGLES = 4_000_000


def band_count(similarity: float) -> int:
    """Bands needed to keep the chance of missing a pair of that similarity at MISS_CHANCE."""
    return 1 if similarity >= 1 else math.ceil(math.log(MISS_CHANCE) / math.log1p(-(similarity**BAND_ROWS)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a block, sorted, and where each text's begin.

    Words are compared with A-Z lower-cased. A text of fewer than ``n`` words has its whole
    sequence as one shingle, a text without words none.
    """
    data = LOWER[data]
    starts, lengths, of_text = find_words(data, offsets, SPACES)
    words = hash_words(data, starts, lengths)
    count = np.diff(of_text)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(size)])
    runs = np.concatenate([hash_runs(words, n), np.zeros(n, np.uint64)])
    place = np.arange(bounds[-1]) + np.repeat(of_text[:-1] - bounds[:-1], size)
    shingles = runs[np.minimum(place, len(runs) - 1)]
    for i in np.flatnonzero((count > 0) & (count < n)).tolist():
        shingles[bounds[i]] = hash_runs(words[of_text[i] : of_text[i + 1]], int(count[i]))[0]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][size > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signatures(shingles: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """Hashes of the bands of each set's circulant MinHash signature, as sets x bands."""
    filled = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(bounds) - 1, bands), np.uint64)
    if not len(filled):
        return keys
    first = mixed(shingles + np.uint64(0x632BE59BD9B4E019))
    begins = bounds[filled]
    for band in range(bands):
        key = np.full(len(filled), band, np.uint64)
        for row in range(BAND_ROWS):
            second = first + np.uint64(band * BAND_ROWS + row)
            second *= np.uint64(0xD6E8FEB86659FD93)
            second ^= second >> np.uint64(32)
            second *= np.uint64(0xCA5A826395121157)
            key = mixed(key + np.minimum.reduceat(second, begins))
        keys[filled, band] = key
    return keys


def link_similar(ids: np.ndarray, sets: list[np.ndarray], bands: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (root, member) that connect all sets joined by similar pairs with a band in common.

    Searches outward from each set; a set that has been reached is never compared again, so a
    group of near copies takes about one comparison for each.
    """
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    keys = np.concatenate(bands)
    owner = np.repeat(np.arange(len(sets)), [len(b) for b in bands])
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    buckets = dict(enumerate(np.split(owner[order], cuts)))
    bucket = np.empty(len(keys), np.int64)
    bucket[order] = np.repeat(np.arange(len(buckets)), np.diff([0, *cuts, len(keys)]))
    own = np.split(bucket, np.cumsum([len(b) for b in bands])[:-1])
    free, marks, links = np.ones(len(sets), bool), np.zeros(int(flat.max()) + 1, np.int64), []
    for root in range(len(sets)):
        if not free[root]:
            continue
        free[root] = False
        todo = [root]
        while todo:
            one = todo.pop()
            near = []
            for b in own[one].tolist():
                buckets[b] = left = buckets[b][free[buckets[b]]]
                near.append(left)
            near = np.unique(np.concatenate(near))
            if not len(near):
                continue
            marks[flat[ends[one] - sizes[one] : ends[one]]] = 1
            size = sizes[near]
            stops = np.cumsum(size)
            places = np.arange(stops[-1]) + np.repeat(ends[near] - stops, size)
            shared = np.add.reduceat(marks[flat[places]], stops - size)
            marks[flat[ends[one] - sizes[one] : ends[one]]] = 0
            reached = near[100 * shared >= percent * (sizes[one] + size - shared)]
            free[reached] = False
            todo += reached.tolist()
            links += [(int(ids[root]), int(ids[i])) for i in reached]
    return links


def in_common_bands(banded: DataFrame) -> DataFrame:
    """Blocks for a first comparison: every set goes to one block of each of its two most common bands.

    ``banded`` has node, size, band and the band's total size. Blocks are dealt anew in each band, so
    that a large group of near copies becomes linked across blocks at two copies of each set.
    """
    bands = F.slice(F.sort_array(F.collect_list(F.struct("total", "band")), asc=False), 1, 2)
    chosen = banded.groupBy("node").agg(bands.alias("chosen")).select("node", F.explode("chosen").alias("at")).select("node", "at.*")
    block = F.pmod(F.hash("node", "band"), F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
    return chosen.select("node", F.col("band").alias("unit"), block.alias("low"), block.alias("high"))


def between_groups(banded: DataFrame, linked: DataFrame) -> DataFrame:
    """Blocks that bring together all sets with a band in common that aren't linked yet.

    ``linked`` has node and component of the links found so far. In each band the largest group
    meets only the blocks of the others, never itself; bands within one group are left out.
    """
    named = linked.withColumnRenamed("component", "of")
    named = materialize(banded.join(named, "node", "left").select("band", "node", "size", F.coalesce("of", "node").alias("of")))
    held = named.groupBy("band", "of").agg(F.sum("size").alias("held"))
    several = held.groupBy("band").agg(F.count("*").alias("groups"), F.max(F.struct("held", "of")).alias("main"), F.sum("held").alias("total"))
    blocks = [F.ceil(size / BLOCK_SHINGLES).cast("int") for size in (F.col("main.held"), F.col("total") - F.col("main.held"))]
    several = materialize(several.where("groups > 1").select("band", F.col("main.of").alias("main"), blocks[0].alias("own"), blocks[1].alias("rest")))
    main = F.col("of") == F.col("main")
    block = F.when(main, F.pmod(F.hash("node"), "own")).otherwise(F.col("own") + F.pmod(F.hash("node"), "rest"))
    others = F.explode(F.sequence(F.when(main, F.col("own")).otherwise(0), F.col("own") + F.col("rest") - 1))
    met = named.join(several, "band").select("node", F.col("band").alias("unit"), block.alias("block"), others.alias("other"))
    return met.select("node", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = LEAST_SIMILARITY,
) -> DataFrame:
    """The group of each document under links of at least ``similarity`` (Jaccard, whole percents).

    Returns id, n_shingles, component_id (the smallest id that links reach) and kept (whether
    that is the document itself), one row per row of ``documents``. Ids are whole numbers. Words
    are runs without white space, A-Z lower-cased. Documents without words, NULL included, are
    linked with nothing. Repeated rows give repeated results; an id with several texts belongs to
    the groups of all of them, as one. Rows without an id are left out.

    Equal sets are grouped first, so copies cost one comparison together. Candidates that bands
    chain into a group larger than ``BLOCK_SHINGLES`` are compared band by band: first a part of
    each band, which links near copies, then only sets that are still apart.
    """
    percent, bands = round(100 * similarity), band_count(similarity)
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")

    def sign(batches):
        for rows, data, offsets in text_blocks(batches):
            shingles, bounds = shingle_sets(data, offsets, shingle_words)
            checks = []
            for seed in (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(seed)), dtype=np.uint64)])
                checks.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
            keys = signatures(shingles, bounds, bands).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(np.diff(bounds)), *checks, lists], ["id", "n_shingles", "set_a", "set_b", "bands"])

    signed = materialize(source.mapInArrow(sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    one_set = ["set_a", "set_b"]
    classes = materialize(
        signed.where("n_shingles > 0").groupBy(*one_set).agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    members = classes.select("node", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.sum("size").alias("total"))
    shared = materialize(shared.where("first != last").drop("last"))
    candidates = components(members.join(shared, "band").where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    candidates = materialize(candidates.join(classes, "node"))

    def sets_of(batches):
        for rows, data, offsets in text_blocks(batches):
            shingles, bounds = shingle_sets(data, offsets, shingle_words)
            total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(0x2545F4914F6CDD1D)), dtype=np.uint64)])
            same = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64) == rows.column("set_a").to_numpy()
            lists = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(shingles.view(np.int64))).cast(pa.list_(pa.int64()))
            kept = [rows.column(c) for c in ("node", "set_a", "set_b")]
            yield pa.RecordBatch.from_arrays([*kept, lists], ["node", *one_set, "shingles"]).filter(pa.array(same))

    wanted = candidates.select("node", *one_set)
    texts = source.join(wanted, source["id"] == wanted["node"]).select("node", *one_set, "text")
    sets = texts.mapInArrow(sets_of, "node long, set_a long, set_b long, shingles array<long>").dropDuplicates(["node", *one_set])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = link_similar(group["node"].to_numpy(), [s.view(np.uint64) for s in group["shingles"]], list(group["bands"]), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def links_within(placed: DataFrame) -> DataFrame:
        return placed.join(sets, ["node", *one_set]).groupBy("unit", "low", "high").applyInPandas(compare, "a long, b long")

    sizes = candidates.groupBy("component").agg(F.sum("size").alias("total"))
    large = materialize(sizes.where(F.col("total") > BLOCK_SHINGLES).select("component"))
    one_task = [F.col("component").alias("unit"), F.lit(0).alias("low"), F.lit(0).alias("high")]
    whole = candidates.join(large, "component", "left_anti").select(*one_task, "node", *one_set, "bands")
    if large.isEmpty():
        links = links_within(whole)
    else:
        sets = materialize(sets)
        crowded = materialize(candidates.join(large, "component").select("node", *one_set, "size", "bands"))
        banded = materialize(crowded.select("node", "size", F.explode("bands").alias("band")).join(shared.drop("first"), "band"))
        details = crowded.drop("size")
        links = materialize(links_within(whole.unionByName(in_common_bands(banded).join(details, "node"))))
        links = links.unionByName(links_within(between_groups(banded, components(links)).join(details, "node")))
    linked = components(links)
    grouped = classes.select(*one_set, "node").join(linked, "node", "left").select(*one_set, F.coalesce("component", "node").alias("component"))
    # Sets without shingles have no class; their documents stand alone.
    result = signed.drop("bands").join(grouped, one_set, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
