"""Exact similarity join of documents under the Jaccard distance of their word n-grams.

Unrelated documents share nothing and are all equally far apart, so a metric
alone can't separate them.  The join therefore works in two steps:

1. *Candidates.*  The n-gram space is cut by hash into more parts than two
   similar documents can differ in.  They must then agree on all of some part,
   whose digest brings them together.  Linked candidates form clusters, and
   no link leaves its cluster.
2. *Metric join.*  A cluster is a region.  While a region's own documents are
   more than a task should hold, some of them become pivots: every document
   belongs to the nearest pivot and also visits each pivot that is at most
   twice the link distance further away.  By the triangle inequality two
   linked documents then meet where either belongs, so regions are joined on
   their own, after as many splits as it takes.

Only one document of each distinct n-gram set takes part, and a region yields
a few rows for each document, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import text as T
from tickline.llm.components import connected_components, lowest_connected
from tickline.llm.storage import stored
from tickline.session import materialize

REGION_SHINGLES = 4_000_000
WAITING_BYTES = 8 << 20
SPLITS = 3
PIVOTS = 12
MOST_VISITS = 2
HITS = 2_000_000

_VALUE_BITS = np.uint64(52)
_VALUES = np.uint64((1 << 52) - 1)


def shingle_sets(piece: T.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of each row, end to end, and where each row's begin (one more than rows).

    ASCII capitals are folded.  A text of fewer words than ``width`` is one n-gram.
    """
    found = T.words(piece, T.NOT_BLANK)
    hashes, owners = T.Hasher(piece.data, fold_case=True).spans(found.starts, found.ends), found.owners()
    grams, rows = [T.windows(hashes, width)], [owners[: max(len(owners) - width + 1, 0)]]
    inside = rows[0] == owners[width - 1 :]
    grams[0], rows[0] = grams[0][inside], rows[0][inside]
    n_words = np.diff(found.first)
    for length in range(1, width):
        short = np.flatnonzero(n_words == length)
        if len(short):
            words = hashes[found.first[short][:, None] + np.arange(length)]
            total = words[:, 0].copy()
            for k in range(1, length):
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[:, k]
            grams.append(T.mix(total + np.uint64(length)))
            rows.append(short)
    keys = np.sort(np.concatenate(rows).astype(np.uint64) << _VALUE_BITS | np.concatenate(grams) >> np.uint64(12))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys >> _VALUE_BITS, np.arange(len(n_words) + 1).astype(np.uint64))
    return keys & _VALUES, first


def _group_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number that is equal for equal sets."""
    return T.mix(_group_sums(T.mix(values), first) + np.diff(first).astype(np.uint64)).view(np.int64)


@cache
def size_classes(percent: int, upto: int = 1 << 31) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of set sizes: lower limit, how many n-grams a linked pair can differ in if its smaller set is of the class, and parts.

    Sets that link are of the same class or of neighbouring ones.  There are
    enough parts for most sets of a class to have n-grams in more parts than
    a linked pair can differ in, and a quarter more, so that the emptiest can
    be left out.
    """
    limits = [1]
    while limits[-1] < upto:
        limits.append(max(limits[-1] + 1, -(-100 * limits[-1] // percent)))
    largest = np.array(limits[1:]) - 1
    differ = (100 - percent) * (largest + 100 * largest // percent) // (100 + percent)
    smallest, parts = np.array(limits[:-1]), differ * 5 // 4 + 2
    for _ in range(64):
        empty = parts * np.exp(-smallest / parts)
        parts = np.where(parts - empty - 2 * np.sqrt(empty) <= differ, np.minimum(parts + parts // 64 + 1, 2 * differ + 2), parts)
    return smallest, differ, parts


def region_keys(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of parts of each set such that linked sets share one, and the row of each digest.

    A pair that differs in at most d n-grams differs in at most d parts.  If
    more than d parts of either set hold anything, one that does is equal in
    both.  A set that clusters in fewer parts adds those of another hash, and
    so on until one spreads it well; its partner has stopped no earlier or is
    spread well itself.

    Of more than d + 1 parts, the d + 1 with most n-grams do, as unrelated sets
    seldom agree on those.  Equal parts rank equally, so the one that a pair
    agrees on among the choice of the stricter set is also chosen by the other.
    """
    limits, differ, n_parts = size_classes(percent)
    size = np.diff(first)
    own = np.searchsorted(limits, size, side="right") - 1
    keys, owners = [], []
    for below in (0, 1):
        kind = own - below
        rows = np.flatnonzero((size > 0) & (kind >= 0))
        rows = rows[differ[kind[rows]] > 0]
        again = 0
        while len(rows):
            count = size[rows]
            border = np.concatenate([[0], np.cumsum(count)])
            mine = values[np.arange(border[-1]) + np.repeat(first[rows] - border[:-1], count)]
            at = np.repeat(np.arange(len(rows)), count)
            if again:
                mine = T.mix(mine + np.uint64(again)) & _VALUES
                order = np.lexsort((mine, at))
                mine = mine[order]
            d = differ[kind[rows]]
            parts = n_parts[kind[rows]].astype(np.uint64)
            part = (mine >> np.uint64(20)) * parts[at] >> np.uint64(32)
            new = np.ones(len(mine), bool)
            new[1:] = (part[1:] != part[:-1]) | (at[1:] != at[:-1])
            starts = np.flatnonzero(new)
            digest = _group_sums(T.mix(mine), np.append(starts, len(mine)))
            at = at[starts]
            where = kind[rows][at].astype(np.uint64) << np.uint64(40) | part[starts] << np.uint64(8) | np.uint64(again & 255)
            key = T.mix(digest ^ T.mix(where))
            order = np.lexsort((key, -np.diff(np.append(starts, len(mine))), at))
            place = np.arange(len(at)) - np.searchsorted(at, at)
            fullest = order[place <= d[at]]
            keys.append(key[fullest])
            owners.append(rows[at[fullest]])
            rows = rows[np.bincount(at, minlength=len(rows)) <= d]
            again += 1
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, set_id) in order of key: an edge from each set to the first of its key."""
    last_key = last_id = None
    for batch in batches:
        keys, ids = (np.asarray(c) for c in batch.columns)
        if not len(keys):
            continue
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        pivots = ids[starts]
        if last_key == keys[0]:
            pivots[0] = last_id
        pivot = np.repeat(pivots, np.diff(np.append(starts, len(keys))))
        last_key, last_id = keys[-1], pivot[-1]
        apart = ids != pivot
        edges = np.unique(np.stack([ids[apart], pivot[apart]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])


def _clusters(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that may link with another: set_id, cluster."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in T.pieces(batches):
            values, first = shingle_sets(piece, width)
            ids = set_ids(values, first)
            one_each = np.unique(ids, return_index=True)[1]
            size = np.zeros(len(ids), np.int64)
            size[one_each] = np.diff(first)[one_each]
            border = np.concatenate([[0], np.cumsum(size)])
            chosen = np.arange(border[-1]) + np.repeat(first[:-1] - border[:-1], size)
            found, rows = region_keys(values[chosen], border, percent)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids[rows])], ["key", "set_id"])

    found = T.map_texts(docs.select("text"), keys, "key long, set_id long")
    meetings = T.map_texts(found.repartition("key").sortWithinPartitions("key"), _meetings, "a long, b long")
    return connected_components(meetings).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sets in a binary column end to end, and where each begins."""
    sizes = np.array([len(x) // 8 if x is not None else 0 for x in column.to_pylist()], np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64), np.concatenate([[0], np.cumsum(sizes)])


def _overlaps(index: tuple[np.ndarray, np.ndarray, int], values: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which sets (query row, indexed row) have values in common, and how many.  ``index``: sorted values, their rows, number of rows."""
    known, rows, n_rows = index
    low, high = np.searchsorted(known, values, side="left"), np.searchsorted(known, values, side="right")
    hits = high - low
    load = np.concatenate([[0], np.cumsum(hits)])[first]
    at = 0
    while at < len(first) - 1:
        end = int(np.searchsorted(load, load[at] + HITS, side="right")) - 1
        end = min(max(end, at + 1), at + max(1, 2 * HITS // n_rows), len(first) - 1)
        span = slice(first[at], first[end])
        count = hits[span]
        border = np.concatenate([[0], np.cumsum(count)])
        partner = rows[np.arange(border[-1]) + np.repeat(low[span] - border[:-1], count)]
        asker = np.repeat(np.repeat(np.arange(end - at), np.diff(first[at : end + 1])), count)
        common = np.bincount(asker * n_rows + partner, minlength=(end - at) * n_rows)
        pairs = np.flatnonzero(common)
        yield at + pairs // n_rows, pairs % n_rows, common[pairs]
        at = end


def _nearest(columns: dict[str, np.ndarray | pa.Array], pivots: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each set the pivots whose region it enters: row, pivot, and whether it belongs there."""
    values, first = _flat(columns["shingles"])
    p_values, p_first = _flat(pa.array(pivots, pa.binary()))
    p_rows = np.repeat(np.arange(len(pivots)), np.diff(p_first))
    order = np.argsort(p_values, kind="stable")
    size, p_size = np.diff(first), np.diff(p_first)
    distance = np.ones((len(size), len(pivots)))
    for rows, partners, common in _overlaps((p_values[order], p_rows[order], len(pivots)), values, first):
        distance[rows, partners] = 1 - common / (size[rows] + p_size[partners] - common)
    nearest = distance.argmin(1)
    window = distance.min(1) + 2 * (100 - percent) / 100 + 1e-9
    rows, partners = np.nonzero(distance <= window[:, None])
    return rows, partners, nearest[rows] == partners


_MEMBER = "region long, own boolean, set_id long, copies long, shingles binary, parent long"


def _split(members: DataFrame, crowded: DataFrame, percent: int, turn: int) -> DataFrame:
    """Split crowded regions (region, n_own) around pivots."""
    draw = F.pmod(F.xxhash64(F.lit(turn), "set_id"), F.lit(1 << 40)) / (1 << 40)
    inside = members.join(crowded, "region")
    pivots = inside.where(F.col("own") & (draw < PIVOTS / F.col("n_own"))).groupBy("region").agg(F.array_sort(F.collect_list("shingles")).alias("pivots"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = np.asarray(batch.column(0))
            for region in np.unique(regions):
                mine = batch.take(pa.array(np.flatnonzero(regions == region)))
                around = mine.column(5)[0].as_py() or [b""]
                rows, pivot, nearest = _nearest({"shingles": mine.column(4)}, around, percent)
                took = mine.take(pa.array(rows))
                new = T.mix(np.uint64(region.view(np.uint64)) ^ T.mix(pivot.astype(np.uint64) + np.uint64(turn << 32 | 1))).view(np.int64)
                own = np.asarray(took.column(1)) & nearest
                yield pa.RecordBatch.from_arrays([pa.array(new), pa.array(own), *(took.column(k) for k in (2, 3, 4, 0))], ["region", "own", "set_id", "copies", "shingles", "parent"])

    paired = inside.join(pivots, "region", "left").select("region", "own", "set_id", "copies", "shingles", "pivots")
    return T.map_texts(paired, spread, _MEMBER)


def _blocks(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Divide the own documents of regions that pivots can't thin out; all others visit each part that got any."""
    parts = F.ceil(F.col("weight") * 2 / REGION_SHINGLES).cast("long")
    mine = F.pmod(F.xxhash64(F.lit("block"), "set_id"), parts)
    inside = members.join(crowded, "region").withColumn("mine", mine)
    filled = inside.where("own").groupBy("region").agg(F.collect_set("mine").alias("filled"))
    spread = inside.join(filled, "region").withColumn("part", F.explode("filled"))
    return spread.select(F.xxhash64("region", "part").alias("region"), (F.col("own") & (F.col("mine") == F.col("part"))).alias("own"), "set_id", "copies", "shingles")


def _settle(members: DataFrame, percent: int) -> DataFrame:
    """Split regions until each one's own sets fit into a task.

    Where sets enter more than ``MOST_VISITS`` of the new regions on average,
    distances say too little to part them, and the region is divided by hash.
    """
    weight = F.when(F.col("own"), F.length("shingles") / 8).otherwise(0)
    done = []
    for turn in range(SPLITS + 1):
        sizes = members.groupBy("region").agg(F.sum(weight).alias("weight"), F.count_if("own").alias("n_own"), F.count(F.lit(1)).alias("n_rows"))
        crowded = materialize(sizes.where((F.col("weight") > REGION_SHINGLES) & (F.col("n_own") > 1)))
        if crowded.isEmpty():
            break
        done.append(members.join(crowded, "region", "left_anti"))
        if turn == SPLITS:
            done.append(_blocks(members, crowded))
            return reduce(DataFrame.union, done)
        split = materialize(_split(members, crowded, percent, turn))
        grown = split.groupBy(F.col("parent").alias("region")).agg(F.count(F.lit(1)).alias("n_after")).join(crowded, "region")
        dense = materialize(grown.where(F.col("n_after") > MOST_VISITS * F.col("n_rows")).drop("n_after"))
        done.append(_blocks(members, dense))
        members = split.join(dense, split["parent"] == dense["region"], "left_anti").drop("parent")
    return reduce(DataFrame.union, done, members)


class _Rows:
    """Sets of some regions, flattened."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        self.region, self.own, self.ids, self.copies = (np.asarray(batch.column(k)) for k in range(4))
        self.values, self.first = _flat(batch.column(4))
        self.size = np.diff(self.first)
        self.values = self.values ^ T.mix(np.repeat(self.region.view(np.uint64), self.size))


def _links(percent: int):
    """Join regions: rows in order of region, own sets first."""
    def compare(mine: pa.Table, asking: pa.Table) -> pa.RecordBatch:
        own, rows = _Rows(mine.combine_chunks()), _Rows(asking.combine_chunks())
        order = np.argsort(own.values, kind="stable")
        index = own.values[order], np.repeat(np.arange(len(own.ids)), own.size)[order], len(own.ids)
        # near copies have very many links, so only their numbers and one edge for each set are kept
        asked, found = np.zeros(len(rows.ids), np.int64), np.zeros(len(own.ids), np.int64)
        node = near = np.zeros(0, np.int64)
        for a, b, common in _overlaps(index, rows.values, rows.first):
            close = (100 * common >= percent * (rows.size[a] + own.size[b] - common)) & (rows.ids[a] != own.ids[b])
            a, b = a[close], b[close]
            if not len(a):
                continue
            once = own.ids[b] < rows.ids[a]  # a pair counts where its lower set belongs
            asked += np.bincount(a[once], own.copies[b[once]], len(asked)).astype(np.int64)
            found += np.bincount(b[once], rows.copies[a[once]], len(found)).astype(np.int64)
            # every link must count for connection, also between sets of one asker's partners: these hang together through it
            starts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            edges = np.unique(np.repeat(b[starts], np.diff(np.append(starts, len(a)))) * len(found) + b)
            node, near = lowest_connected(
                np.concatenate([node, rows.ids[a[starts]], own.ids[edges % len(found)]]), np.concatenate([near, own.ids[b[starts]], own.ids[edges // len(found)]])
            )
        ids, links = np.concatenate([rows.ids, own.ids]), np.concatenate([asked, found])
        linked = links > 0
        ends = [np.concatenate([x, ids[linked]]) for x in (node, near)]
        return pa.RecordBatch.from_arrays([*map(pa.array, ends), pa.array(np.concatenate([np.zeros(len(node), np.int64), links[linked]]))], ["a", "b", "links"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = asking = None  # own sets of the regions at hand; rows that still have to be compared with them
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            mine = table.filter(table.column(1))
            region, last_is_own = table.column(0)[-1], table.column(1)[-1].as_py()
            own = mine if own is None else pa.concat_tables([own, mine])
            asking = table if asking is None else pa.concat_tables([asking, table])
            if asking.nbytes < min(WAITING_BYTES, 8 * REGION_SHINGLES):
                continue
            # rows of the last region wait while more of its own sets may follow
            same = np.asarray(asking.column(0)) == region.as_py()
            ready = asking.filter(pa.array(~same)) if last_is_own else asking
            if ready.num_rows and own.num_rows:
                yield compare(own, ready)
            asking = asking.filter(pa.array(same)) if last_is_own else None
            own = own.filter(pa.array(np.asarray(own.column(0)) == region.as_py()))
        if asking is not None and asking.num_rows and own.num_rows:
            yield compare(own, asking)

    return join


def similar_documents(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id and text.  Returns one row per row of ``docs``:
    doc_id, n_shingles (the set's size), component_id (the lowest doc_id
    reachable by links, itself included) and n_links (rows that it links with).

    A null text, or one without words, has an empty set and links with
    nothing.  Repeated rows link with each other.  ``percent`` is 70 at least:
    looser links could differ in more n-grams than their sets have parts.  Sets are held as 52-bit
    hashes, so two different n-grams of a document count as one with a
    probability of about one in 10**15.
    """
    if percent < 70:
        raise ValueError("percent must be at least 70")

    def describe(piece: T.Texts) -> list:
        values, first = shingle_sets(piece, width)
        return [np.diff(first), set_ids(values, first)]

    sets = materialize(T.with_columns(docs, describe, "n_shingles long, set_id long", keep=["doc_id"]))
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest_id"), F.count(F.lit(1)).alias("copies"))
    clusters = _clusters(docs, width, percent)
    members = clusters.join(distinct, "set_id").select(F.col("cluster").alias("region"), F.lit(True).alias("own"), F.col("set_id").alias("wanted"), "copies", "lowest_id")

    def shingles(piece: T.Texts) -> list:
        values, first = shingle_sets(piece, width)
        return [set_ids(values, first), [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]]

    texts = members.join(docs.select("doc_id", "text"), F.col("lowest_id") == F.col("doc_id"))
    found = T.with_columns(texts, shingles, "set_id long, shingles binary", keep=["region", "own", "wanted", "copies"]).where("set_id = wanted")
    regions = _settle(materialize(found.select("region", "own", "set_id", "copies", "shingles")), percent)
    ordered = regions.repartition("region").sortWithinPartitions("region", F.col("own").desc())
    links = materialize(T.map_texts(ordered, _links(percent), "a long, b long, links long"))
    joined = connected_components(links.select("a", "b")).select(F.col("node").alias("set_id"), "component")
    n_links = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("others"))
    labelled = distinct.join(joined, "set_id", "left").join(n_links, "set_id", "left")
    group = F.coalesce("component", "set_id")
    lowest = labelled.groupBy(group.alias("group_id")).agg(F.min("lowest_id").alias("component_id"))
    labels = labelled.withColumn("group_id", group).join(lowest, "group_id").select("set_id", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    full = sets.where("n_shingles > 0").join(labels, "set_id").select("doc_id", "n_shingles", "component_id", "n_links")
    return full.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id", F.lit(0).cast("long")))


def keep_representatives(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, that with the lowest id; columns stay as they are.

    Documents are told apart by id and text together, so none is lost where
    ids are null or shared: different texts under one id are documents of
    their own, and a null id comes last in its group.  Of rows that repeat
    both, one stays.
    """
    key = F.xxhash64("doc_id", "text").alias("row_key")
    groups = similar_documents(docs.select(key.alias("doc_id"), "text"), width=width, percent=percent).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = docs.select(key, "doc_id").groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "rows")
    named = materialize(groups.join(ids, "row_key").select("component_id", order.alias("named")))
    first = named.groupBy("component_id").agg(F.min("named").alias("first"), F.count(F.lit(1)).alias("members"))
    # the copies to drop are far fewer than the documents to keep; a stored table tells Spark how few, so that no text has to move
    copies = named.join(first.where("members > 1"), "component_id").where("named.row_key != first.row_key")
    kept = docs.select("*", key.alias("__row_key")).join(stored(copies.select(F.col("named.row_key").alias("__row_key"))), "__row_key", "left_anti")
    if not first.where("first.rows > 1").isEmpty():
        kept = kept.dropDuplicates(["__row_key"])
    return kept.select(*docs.columns)


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nearly all of their four-word sequences."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), width=4, percent=85)
