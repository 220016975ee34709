"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every shingle set gets a fast similarity sketch. In each round all shingles of a set are hashed into the sketch's places, and a place that is still
empty keeps the smallest hash it gets. Large sets fill every place within a few rounds. After as many random rounds as
there are places, every further round fills one given place, so no place stays empty. Two sets agree at a place
with a chance equal to their similarity, with the concentration that independent places would have.

Bands of a few places are keys. Sets that share one, directly or through others, form a cluster, and only
the full sets within a cluster are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import mixed, slices, split_words
from tickline.llm.components import component_roots
from tickline.sources.tables import fresh_location, read_table

#: Bands and places in each. Sets with a similarity of 0.8 share no band with a chance of 4 in 10 million.
BANDS, ROWS = 28, 4
PLACES = BANDS * ROWS
#: Sets of one cluster that are compared in one task.
BLOCK_SETS = 4096
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(text: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, and where each text's begin.

    Words are separated by ASCII white space, A-Z lower-cased. A text with fewer words has one shingle, all of them; one without words has none.
    """
    words = split_words(text)
    first = words.first()
    n = np.diff(first)
    hashes = words.hashes()
    count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(text)), count)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][doc]
    last = first[1:][doc]
    value = np.zeros(len(doc), np.uint64)
    for k in range(shingle):
        at = begin + k
        word = hashes[np.minimum(at, max(0, len(hashes) - 1))]
        value = np.where(at < last, mixed(value + np.uint64(k + 1)) + word, value)
    value = np.minimum(mixed(value), _EMPTY - np.uint64(1))
    order = np.argsort(value)
    small = np.uint16 if len(text) < 1 << 16 else np.int64
    order = order[np.argsort(doc[order].astype(small), kind="stable")]
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[new], np.searchsorted(doc[new], np.arange(len(text) + 1))


def similarity_sketches(values: np.ndarray, at: np.ndarray, places: int = PLACES) -> np.ndarray:
    """One row of ``places`` numbers per set; sets without elements keep the largest number everywhere."""
    sets = len(at) - 1
    sketch = np.full(sets * places, _EMPTY)
    size = np.diff(at)
    live = np.flatnonzero(size)
    owner = np.repeat(np.arange(sets), size)
    for turn in range(2 * places):
        if not len(live):
            break
        if len(live) < sets:
            keep = np.zeros(sets, bool)
            keep[live] = True
            mine = keep[owner]
            values, owner = values[mine], owner[mine]
        spread = mixed(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < places:
            place = ((spread >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - places
        cell = owner * places + place
        empty = sketch[cell] == _EMPTY
        np.minimum.at(sketch, cell[empty], np.minimum(mixed(spread[empty] ^ np.uint64(turn)), _EMPTY - np.uint64(1)))
        live = live[(sketch.reshape(sets, places)[live] == _EMPTY).any(axis=1)]
    return sketch.reshape(sets, places)


def _written(frame: DataFrame, purpose: str) -> DataFrame:
    path = fresh_location(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _digests(values: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that are equal for equal sets."""
    out = []
    for salt in (0x51, 0xA7):
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values ^ np.uint64(salt << 48)), out=total[1:])
        out.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
    return out


def sketch_table(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the set and its band keys, for every row."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=1 << 21):
            values, at = shingle_sets(rows.column("text"), shingle)
            sketch = similarity_sketches(values, at)
            bands = np.zeros((len(sketch), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = mixed(bands + sketch[:, row::ROWS])
            listed = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(at)), *map(pa.array, _digests(values, at)), listed],
                ["doc_id", "n_shingles", "set1", "set2", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, n_shingles long, set1 long, set2 long, bands array<long>")


def _full_sets(documents: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """node, cluster and ``hashes``, the whole shingle set, of the given nodes, computed again from their texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=1 << 21):
            values, at = shingle_sets(rows.column("text"), shingle)
            first, second = _digests(values, at)
            # another text under the same doc_id isn't the one wanted
            own = pa.array((rows.column("set1").to_numpy() == first) & (rows.column("set2").to_numpy() == second))
            raw, edges = values.tobytes(), (8 * at).tolist()
            sets = pa.array([raw[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("cluster"), sets], ["node", "cluster", "hashes"]).filter(own)

    wanted = nodes.select("node", "cluster", "set1", "set2", F.col("doc_id").alias("wanted"))
    texts = documents.select("doc_id", "text").join(wanted, F.expr("doc_id <=> wanted"))
    return texts.select("text", "node", "cluster", "set1", "set2").mapInArrow(scan, "node long, cluster long, hashes binary")


def alike(sets: list[np.ndarray], root: np.ndarray, percent: int) -> np.ndarray:
    """Join the roots of all sets that have at least ``percent`` of their union in common, directly or through others.

    Sets under one root already aren't compared any more. Those that have most in common with all others come first, as they join the most.
    """
    root = root.copy()
    size = np.array([len(x) for x in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(element, kind="stable")
    held = np.bincount(element)
    begin = np.cumsum(held) - held
    at = np.append(0, np.cumsum(size))
    reach = np.add.reduceat(held[element], at[:-1])
    for one in np.argsort(-reach, kind="stable").tolist():
        if (root == root[one]).all():
            if (root == root[0]).all():
                break
            continue
        own = element[at[one] : at[one + 1]]
        stop = np.cumsum(held[own])
        met = owner[order[np.repeat(begin[own] - stop + held[own], held[own]) + np.arange(stop[-1])]]
        both = np.bincount(met, minlength=len(sets))
        near = np.unique(root[100 * both >= percent * (size + size[one] - both)])
        if len(near) > 1:
            root[np.isin(root, near)] = near[0]
    return root


def _links(members: DataFrame, percent: int, across: bool) -> DataFrame:
    """node and root for members of clusters that are alike; ``members`` has node, root, cluster and hashes.

    Members of a large cluster are dealt into blocks. Each block is compared within itself or, with ``across``, with every other one too.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    dealt = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1) if across else F.array("block")
    tasks = dealt.withColumn("other", F.explode(others)).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    buckets = max(1, members.count() // (BLOCK_SETS // 2))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby(["cluster", "low", "high"]):
            if len(own) > 1:
                before = own["root"].to_numpy()
                after = alike([np.frombuffer(x, np.uint64) for x in own["hashes"]], before, percent)
                out.append(np.stack([before, after], 1)[before != after])
        found = np.concatenate(out) if out else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]}).drop_duplicates()

    bucket = F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(buckets)).alias("bucket")
    return tasks.select(bucket, "cluster", "low", "high", "root", "hashes").groupBy("bucket").applyInPandas(compare, "a long, b long")


def _confirmed_roots(sets: DataFrame, percent: int) -> DataFrame:
    """node and root of every set that is alike to others of its cluster."""
    links = _written(_links(sets.withColumn("root", F.col("node")), percent, across=False), "links")
    roots = component_roots(links)
    large = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_SETS).select("cluster")
    if not large.head(1):
        return roots
    # blocks of a large cluster are joined by their roots if these are alike; only where that leaves it in parts are all members compared
    for everything in (False, True):
        rooted = sets.join(large, "cluster", "left_semi").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        parted = rooted.groupBy("cluster").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("cluster")
        rooted = rooted.join(parted, "cluster", "left_semi")
        more = _links(rooted if everything else rooted.where("node = root"), percent, across=True)
        links = _written(links.unionByName(more), "links")
        roots = component_roots(links)
    return roots


def near_duplicate_sets(documents: DataFrame, shingle: int = 4, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, for every row of ``documents``.

    Two documents are linked when their distinct shingles have at least ``percent`` of their union in common. Null texts and texts without words have
    no shingles, are linked with nothing and name themselves. Repeated rows share a component. A null doc_id never names a
    component that has another id. An empty table gives no rows.

    Equal sets count once.
    """
    rows = _written(sketch_table(documents, shingle).withColumn("row", F.monotonically_increasing_id()), "sketches")
    sets = rows.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("row").alias("node"))
    nodes = rows.join(sets.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("met")).where("met > 1")
    clusters = component_roots(keyed.join(shared, "band").where("node != first").select("node", "first"))
    clustered = clusters.select("node", F.col("root").alias("cluster")).union(clusters.select("root", "root").distinct())
    full = _written(_full_sets(documents, nodes.join(clustered, "node"), shingle), "shingle-sets")
    roots = _confirmed_roots(full, percent)
    named = rows.join(sets, ["set1", "set2"], "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at least 80% in common, the smallest doc_id of a group is kept."""
    groups = near_duplicate_sets(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))
