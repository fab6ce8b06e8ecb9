"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

A document is its set of distinct word shingles. Documents with equal sets
collapse into one node first, so a group of copies costs one node however
large it is. Signatures follow Ertl's SuperMinHash (2017): in step ``j``
every shingle offers a value in ``[j, j + 1)`` to one slot of its own slot
permutation, and a document stops once all its slots hold values below
``j + 1``. The permutations are drawn from the affine maps modulo the prime
signature length.

Nodes that share a band meet in the band's bucket. A bucket's least node is
its hub. Hubs are compared with their buckets' members on the full shingle
sets. Members that are then in another group than their hub are compared with
all other members of that hub, so every pair that shares a band is either checked
or already in one group. Comparisons run in blocks of a bounded number of
shingles, so no task holds a whole group, and a block reports the links that
join its documents, not every pair.

Defined results: a null or wordless text has no shingles and links with
nothing; a text of fewer words than a shingle is one shingle; rows repeating
an id are versions of one document, and its component's least id decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import content_key, stored, without_rows
from pulsegrid.llm.tokens import LOWER, find_words, hash_windows, mix, signed, slices, text_bytes
from pulsegrid.operators.identity import connected_components

BANDS, BAND_ROWS = 32, 6
SLOTS = 193  # the least prime that holds all bands
BLOCK_SHINGLES = 500_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words, A-Z lower-cased."""
    data, bounds = text_bytes(texts)
    words = find_words(LOWER[data], bounds)
    starts, hashes = hash_windows(words.hashes, words.rows, width)
    cuts = np.searchsorted(starts, words.rows)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SLOTS`` values per non-empty set."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    h = np.concatenate(sets)
    slot, stride = h % np.uint64(SLOTS), np.uint64(1) + h // np.uint64(SLOTS) % np.uint64(SLOTS - 1)
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    for step in range(SLOTS):
        rank = np.uint64(step << 56) | mix(h + np.uint64(step)) >> np.uint64(8)
        np.minimum.at(out.reshape(-1), rows * SLOTS + slot.astype(np.int64), rank)
        unfinished = (out >= np.uint64(step + 1 << 56)).any(axis=1) if step + 1 < SLOTS else np.zeros(len(sets), bool)
        if not unfinished.any():
            break
        more = unfinished[rows]
        rows, h, stride = rows[more], h[more], stride[more]
        slot = (slot[more] + stride) % np.uint64(SLOTS)
    return out


def _set_node(shingles: np.ndarray) -> int:
    """A key of the whole set."""
    return int(signed(mix(mix(shingles).sum(keepdims=True) ^ np.uint64(len(shingles))))[0])


def _sketch(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), width)
            full = [s for s in sets if len(s)]
            bands = np.zeros((0, BANDS), np.int64)
            if full:
                grid = signatures(full)[:, :BANDS * BAND_ROWS].reshape(len(full), BANDS, BAND_ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                for i in range(BAND_ROWS):
                    key = mix(key * np.uint64(0x100000001B3) + grid[:, :, i])
                bands = signed(key)
            sizes = np.array([len(s) for s in sets])
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([_set_node(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))],
                ["doc_id", "n_shingles", "node", "bands"])
    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [s for s in shingle_sets(part.column("text"), width) if len(s)]
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "size", "shingles"])
    return run


def _roots(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The root of each row's group; paths to it are shortened on the way."""
    top = parent[rows]
    while not np.array_equal(up := parent[top], top):
        top = up
    parent[rows] = top
    return top


def _matches(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        """Links that join the block's asking rows with its other rows of the same hub and cell."""
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        cell = mix(block["hub"].to_numpy().view(np.uint64) ^ mix(block["cell"].to_numpy().view(np.uint64)))
        values = mix(np.concatenate(sets) ^ np.repeat(cell, sizes))
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        asks = block["asks"].to_numpy(zero_copy_only=False)
        others = np.flatnonzero(np.repeat(~asks, sizes))
        others = others[np.argsort(values[others])]
        known, owner = values[others], np.repeat(np.arange(len(sets)), sizes)[others]
        node, left, right = block["node"].to_numpy(), [], []
        _, first, place = np.unique(node, return_index=True, return_inverse=True)
        parent = first[place]  # union-find over the block's rows; rows of one node start together
        for row in np.flatnonzero(asks):
            mine = values[cuts[row]:cuts[row + 1]]
            low, high = np.searchsorted(known, mine), np.searchsorted(known, mine, "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found, shared = np.unique(owner[at], return_counts=True)
            near = found[100 * shared >= percent * (sizes[row] + sizes[found] - shared)]
            top, own = _roots(parent, near), _roots(parent, np.array([row]))
            tops, first = np.unique(top, return_index=True)
            near = near[first[tops != own]]
            parent[top] = own
            left.append(np.full(len(near), node[row]))
            right.append(node[near])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        return pa.table({"hi": np.maximum(a, b), "lo": np.minimum(a, b)})
    return run


def _compare(asking: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between each hub's ``asking`` nodes and its ``members`` (both: hub, node).

    Both sides are dealt into blocks by their number of shingles, every asking
    block meets every member block of its hub once (a cell), and cells are packed
    into bins of about the block size.
    """
    def dealt(nodes: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        sized = nodes.join(sets.select("node", "size"), "node")
        blocks = sized.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias(side))
        return nodes, blocks

    asking, ask_blocks = dealt(asking, "ask_blocks")
    members, member_blocks = dealt(members, "member_blocks")
    blocks = ask_blocks.join(member_blocks, "hub")

    def cells(nodes: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own))
        theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("theirs")
        rows = nodes.join(blocks, "hub").select("hub", "node", mine.alias("mine"), theirs)
        first, second = ("mine", "theirs") if asks else ("theirs", "mine")
        return rows.select("hub", "node", F.xxhash64(first, second).alias("cell"), F.lit(asks).alias("asks"))

    rows = stored(cells(asking, "ask_blocks", "member_blocks", True).unionByName(
        cells(members, "member_blocks", "ask_blocks", False)), "near-cells").join(sets, "node")
    total = rows.agg(F.sum("size")).first()[0] or 0
    bins = total // BLOCK_SHINGLES + 1
    return (rows.withColumn("bin", F.pmod(F.xxhash64("hub", "cell"), F.lit(bins)))
            .groupBy("bin").applyInArrow(_matches(percent), "hi long, lo long").distinct())


def _components(links: DataFrame) -> DataFrame:
    """``node, component`` of all nodes with links."""
    ends = links.select(F.col("hi").alias("node")).unionByName(links.select(F.col("lo").alias("node"))).distinct()
    return connected_components(ends, links)


def _one_set_per_node(docs: DataFrame, rows: DataFrame, sketch: DataFrame, width: int) -> DataFrame:
    """``node, size, shingles`` of each node in ``rows`` (node, doc_id), taken from the text of one of its rows.

    A row whose id occurs once is fetched by its id. Nodes that have only repeated ids are
    fetched with all rows of one id and then reduced, so repeated rows count once.
    """
    again = sketch.groupBy("doc_id").count().where("count > 1").withColumnRenamed("doc_id", "again")
    marked = rows.join(again, F.col("doc_id").eqNullSafe(F.col("again")), "left").withColumn("repeated", F.col("count").isNotNull())
    chosen = stored(marked.groupBy("node").agg(F.min(F.struct("repeated", "doc_id")).alias("row")).select("node", "row.*"), "near-wanted")

    def fetched(repeated: bool) -> DataFrame:
        wanted = chosen.where(F.col("repeated") == repeated)
        ids = wanted.select(F.col("doc_id").alias("wanted")).distinct().hint("merge")  # of no bounded size, so never broadcast
        texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted"))).select("text")
        return texts.mapInArrow(_sets(width), "node long, size long, shingles binary")

    only_repeated = chosen.where("repeated").select("node")
    return fetched(False).unionAll(fetched(True).join(only_repeated, "node", "left_semi").dropDuplicates(["node"]))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets' Jaccard similarity is at
    least ``percent`` hundredths; ``component_id`` is the least id reachable
    over links, and ``kept`` marks the document that bears it.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketch = stored(docs.mapInArrow(_sketch(shingle_words), f"doc_id {id_type}, n_shingles long, node long, "
                                    "bands array<long>"), "near-sketches")
    nodes = sketch.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                                                 F.first("bands").alias("bands"))
    in_buckets = nodes.select("node", F.explode("bands").alias("band"))
    hubs = in_buckets.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = stored(in_buckets.join(hubs, "band").where("node != hub").select("hub", "node").distinct(), "near-stars")
    met = stars.select("node").unionByName(stars.select(F.col("hub").alias("node"))).distinct()
    sets = stored(_one_set_per_node(docs, sketch.join(met, "node").select("node", "doc_id"), sketch, shingle_words), "near-sets")

    hub_rows = stars.select("hub", F.col("hub").alias("node")).distinct()
    to_hub = stored(_compare(hub_rows, stars, sets, percent), "near-hub-links")
    group = stored(_components(to_hub), "near-groups")
    own = lambda column: group.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))
    grouped = stars.join(own("node"), "node", "left").join(own("hub"), "hub", "left")
    apart = stored(grouped.where(F.coalesce("node_group", "node") != F.coalesce("hub_group", "hub"))
                   .select("hub", "node"), "near-apart")
    others = _compare(apart, stars.join(apart.select("hub").distinct(), "hub", "left_semi"), sets, percent)

    joined = (others.join(own("hi"), "hi", "left").join(own("lo"), "lo", "left")
              .select(F.coalesce("hi_group", "hi").alias("a"), F.coalesce("lo_group", "lo").alias("b")).where("a != b")
              .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    merged = _components(stored(joined, "near-group-links")).select(F.col("node").alias("group"), F.col("component").alias("root"))
    lone = merged.join(group.select(F.col("component").alias("group")).distinct(), "group", "left_anti")
    roots = (group.join(merged, F.col("component") == F.col("group"), "left")
             .select("node", F.coalesce("root", "component").alias("root"))
             .unionByName(lone.select(F.col("group").alias("node"), "root")))
    rooted = stored(sketch.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
                    .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "near-roots")
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    The least id stays; rows without an id come last, and rows that share an id go by their content key.
    """
    row_id = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), content_key().alias("key"))
    found = near_duplicates(docs.select(row_id.alias("doc_id"), "text"), shingle_words, percent)
    fates = found.groupBy("doc_id.key").agg(F.first("kept").alias("kept"), F.sum(F.sign("n_shingles")).alias("n"))
    fates = stored(fates.where("not kept or n > 1"), "near-fates")
    rows = docs.select(F.struct("*").alias("row"), content_key().alias("key"))
    equal = rows.join(fates.where("kept").select("key"), "key", "left_semi")  # rows equal in id and text
    return without_rows(docs, fates).union(equal.dropDuplicates(["key"]).select("row.*"))
