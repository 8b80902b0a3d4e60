"""Link documents whose word-shingle sets have a Jaccard similarity of at least a threshold.

The join is exact and runs in four steps:

1. Every text becomes a set of shingle hashes; equal sets count once from here on.
2. Shingles are dealt out by hash to find those that more than one set holds.
   A set can only have a partner if the threshold's share of it is held elsewhere.
3. Two linked sets share one of the rarest shingles of each (a prefix of the
   global order by frequency). Sets that share such a shingle form clusters;
   no link leads out of a cluster.
4. Inside a cluster, T-occurrence searches over inverted lists find the links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.components import connected_components
from mailtiming.llm.hashing import pieces
from mailtiming.llm.shingles import shingle_sets
from mailtiming.llm.storage import stored

#: Shingles that a task holds at a time in steps 2 to 4.
TASK_SHINGLES = 3_000_000
#: Those of them that steps 2 and 3 sort at a time, which takes several times the memory of holding them.
PART_SHINGLES = 250_000
#: Cost of a step of a binary search against that of merging one entry; a higher one leaves fewer lists to be probed.
PROBE_COST = 2.0
#: A shingle's identity inside its bucket has this many bits; buckets hold about
#: ``TASK_SHINGLES`` at any corpus size, so false matches stay equally rare.
_BITS = 40


def document_sets(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``<key>, set_key, size`` for every document; documents with equal sets have equal ``set_key``."""
    rows = docs.select(F.col(key), F.col(text))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 1):
                sets = shingle_sets(batch.column(1), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sets.keys.view(np.int64)), pa.array(sets.sizes.astype(np.int64))],
                    [key, "set_key", "size"])

    return rows.mapInArrow(measure, f"`{key}` {rows.schema[key].dataType.simpleString()}, set_key long, size long")


def _packed(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, one plane after another, which compresses well when sorted."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpacked(held: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(held, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins, and the end."""
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(new)


_DEALT = "bucket long, owners binary, sizes binary, owner binary, shingles binary, frequency binary"


def _dealt_rows(bucket: np.ndarray, owner: np.ndarray, shingle: np.ndarray, frequency: np.ndarray | None,
                sizes: dict | np.ndarray, width: int) -> Iterator[tuple]:
    """One row per bucket. Owners are listed once per row and referred to by their place."""
    order = np.lexsort((shingle, bucket))
    bounds = _runs(bucket[order])
    for a, b in zip(bounds[:-1], bounds[1:]):
        at = order[a:b]
        owners, place = np.unique(owner[at], return_inverse=True)
        yield (int(bucket[at[0]]), owners, sizes[at], place, shingle[at], None if frequency is None else frequency[at],
               width)


def _dealt_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(6)]
    for bucket, owners, sizes, place, shingle, frequency, width in rows:
        size = np.zeros(len(owners), np.uint32)
        size[place] = sizes
        for column, value in zip(columns, (
                bucket, _packed(owners, 8), _packed(size.astype(np.uint64), 4), _packed(place.astype(np.uint64), 4),
                _packed(shingle, width), b"" if frequency is None else frequency.astype(np.uint16).tobytes())):
            column.append(value)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
        [part.split()[0] for part in _DEALT.split(", ")])


def _gathered(table: pa.Table, width: int, by_owner: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """Owner, size, shingle and frequency of the pairs dealt to a bucket, some ``PART_SHINGLES`` pairs at a time.

    All pairs with the same shingle, or the same owner if ``by_owner``, come
    together, and those with larger ones come later.
    """
    held = [[value.as_buffer() for value in table.column(i)] for i in range(1, 6)]
    owners, sizes = (np.concatenate([_unpacked(v, w) for v in held[i]]) for i, w in ((0, 8), (1, 4)))
    pairs = sum(v.size for v in held[2]) // 4
    place, shingle, end, listed = np.empty(pairs, np.uint32), np.empty(pairs, np.uint64), 0, 0
    for listed_here, at, values in zip(held[0], held[2], held[3]):
        begin, end = end, end + at.size // 4
        place[begin:end] = _unpacked(at, 4) + np.uint64(listed)
        shingle[begin:end] = _unpacked(values, width)
        listed += listed_here.size // 8
    frequency = np.concatenate([np.frombuffer(v, np.uint16) for v in held[4]])
    parts, largest = pairs // PART_SHINGLES + 1, 2**(64 if by_owner else _BITS)
    for i in range(parts):
        least, most = np.uint64(largest * i // parts), np.uint64(largest * (i + 1) // parts - 1)
        inside = (owners >= least) & (owners <= most) if by_owner else (shingle >= least) & (shingle <= most)
        chosen = np.flatnonzero(inside[place] if by_owner else inside)
        at = place[chosen]
        yield owners[at], sizes[at].astype(np.uint32), shingle[chosen], frequency[chosen] if len(frequency) else frequency


def _needed(size: np.ndarray | int, least: Fraction) -> np.ndarray | int:
    """The smallest overlap that a set of this size has with any partner."""
    return -(-size * least.numerator // least.denominator)


def _shared_pairs(table: pa.Table, buckets: int) -> pa.RecordBatch:
    """The pairs of a bucket whose shingle more than one set holds, with its frequency, dealt out anew by their owners."""
    found = []
    for owner, size, shingle, _ in _gathered(table, 5):
        order = np.lexsort((owner, shingle))
        owner, size, shingle = owner[order], size[order], shingle[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
        owner, size, shingle = owner[new], size[new], shingle[new]
        held = np.diff(_runs(shingle))
        frequency = np.repeat(np.minimum(held, 65_535).astype(np.uint16), held)
        common = frequency > 1
        found.append((owner[common], size[common], shingle[common], frequency[common]))
    owner, size, shingle, frequency = (np.concatenate(part) for part in zip(*found))
    token = shingle + np.uint64(int(table.column(0)[0].as_py()) << _BITS)
    return _dealt_batch(_dealt_rows((owner % np.uint64(buckets)).astype(np.int64), owner, token, frequency, size, 8))


def sets_with_shared_shingles(docs: DataFrame, shingles: int, words: int, least: Fraction, text: str) -> DataFrame:
    """The sets that may have a partner: ``set_key, size, tokens, rarest``.

    ``tokens`` are the shingles also held by another set, the rarest first, and
    ``rarest`` those of them that a partner must share one of.
    """
    buckets = shingles // TASK_SHINGLES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.empty(0, np.uint64)
        for whole in batches:
            for batch in pieces(whole, 0):
                sets = shingle_sets(batch.column(0), words)
                first = np.zeros(len(sets.keys), bool)
                first[np.unique(sets.keys, return_index=True)[1]] = True
                first &= ~np.isin(sets.keys, done)
                done = np.append(done, sets.keys[first])
                kept = first[sets.texts]
                shingle, owner = sets.shingles[kept], sets.texts[kept]
                if len(shingle):
                    bucket = (shingle >> np.uint64(_BITS)) % np.uint64(buckets)
                    yield _dealt_batch(_dealt_rows(bucket.astype(np.int64), sets.keys[owner],
                                                   shingle & np.uint64(2**_BITS - 1), None, sets.sizes[owner], 5))

    def share(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_shared_pairs(table, buckets)])

    def assemble(table: pa.Table) -> pa.Table:
        found = []
        for owner, size, token, frequency in _gathered(table, 8, by_owner=True):
            order = np.lexsort((token, frequency, owner))
            owner, size, token = owner[order], size[order].astype(np.int64), token[order]
            bounds = _runs(owner)
            starts, held = bounds[:-1], np.diff(bounds)
            needed = _needed(size[starts], least)
            kept = np.flatnonzero(held >= needed)
            tokens = [token[starts[i]:starts[i] + held[i]].view(np.int64) for i in kept]
            found.append(pa.table({
                "set_key": pa.array(owner[starts[kept]].view(np.int64)), "size": pa.array(size[starts[kept]]),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "rarest": pa.array([t[:held[i] - needed[i] + 1] for t, i in zip(tokens, kept)], pa.list_(pa.int64()))}))
        return pa.concat_tables(found)

    return (docs.select(text).mapInArrow(deal, _DEALT)
            .groupBy("bucket").applyInArrow(share, _DEALT)
            .groupBy("bucket").applyInArrow(assemble, "set_key long, size long, tokens array<long>, rarest array<long>"))


def _occurrence_search(lists: list[np.ndarray], needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets that occur in at least ``needed`` of the sorted inverted ``lists``, and in how many.

    DivideSkip: a set that reaches ``needed`` must be in one of the short lists
    often enough even if all long lists hold it. The short lists are merged,
    and only what remains is looked up in the long ones by binary search.
    """
    lists = sorted(lists, key=len)
    long = min(needed - 1, int(needed / (PROBE_COST * math.log2(len(lists[-1]) + 1) + 1)))
    count = np.bincount(np.concatenate(lists[:len(lists) - long]))
    candidates = np.flatnonzero(count >= needed - long)
    count = count[candidates]
    for postings in lists[len(lists) - long:]:
        if not len(candidates):
            break
        place = np.minimum(np.searchsorted(postings, candidates), len(postings) - 1)
        count = count + (postings[place] == candidates)
    enough = count >= needed
    return candidates[enough], count[enough]


def _link_search(size: np.ndarray, starts: np.ndarray, tokens: np.ndarray, least: Fraction) -> Callable[[int], np.ndarray]:
    """A function that finds all sets linked with one set, itself included."""
    owner = np.repeat(np.arange(len(size)), np.diff(starts))
    code = np.unique(tokens, return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    postings, bounds = owner[order], np.searchsorted(code[order], np.arange(code.max() + 2))
    p, q = least.numerator, least.denominator

    def linked(at: int) -> np.ndarray:
        lists = [postings[bounds[c]:bounds[c + 1]] for c in code[starts[at]:starts[at + 1]]]
        found, overlap = _occurrence_search(lists, int(_needed(int(size[at]), least)))
        return found[overlap * (p + q) >= p * (size[at] + size[found])]

    return linked


def _linked_groups(count: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """A label per set; sets connected by links have equal labels.

    Sets are searched for one at a time until all that were not yet searched
    for are connected, as further links could not connect anything new.
    """
    label, open_sets = np.arange(count), np.ones(count, bool)
    while True:
        left = np.flatnonzero(open_sets)
        labels, held = np.unique(label[left], return_counts=True)
        if len(labels) < 2:
            return label
        at = left[np.argmax(label[left] != labels[held.argmax()])]
        open_sets[at] = False
        joined = np.unique(np.append(label[linked(at)], label[at]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def _linked_documents(linked: Callable[[int], np.ndarray], copies: np.ndarray, side: np.ndarray) -> np.ndarray:
    """How many documents hold a set linked with each set, other than the set itself.

    Where two blocks meet, ``side`` tells them apart and only links between them
    count; it is 0 where a block meets itself.
    """
    links = np.zeros(len(copies), np.int64)
    for at in range(len(copies)):
        found = linked(at)
        links[at] = copies[found[(found != at) & ((side[at] == 0) | (side[found] != side[at]))]].sum()
    return links


def links_in_clusters(sets: DataFrame, clusters: DataFrame, least: Fraction) -> DataFrame:
    """Edges ``a, b`` between set keys that connect exactly what links connect.

    If ``sets`` has a column ``copies``, the number of documents with each set,
    every set is searched for, and ``links`` adds up to the documents linked
    with set ``a`` that hold another set.

    Small clusters share a task. A cluster of more than ``TASK_SHINGLES`` is cut
    into blocks, and each pair of blocks is searched in a task of its own.
    """
    sized = clusters.join(sets.select("set_key", F.size("tokens").alias("held")), F.col("node") == F.col("set_key"))
    weights = sized.groupBy("component").agg(F.sum("held").alias("weight")).withColumnRenamed("component", "of")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    groups = total // TASK_SHINGLES * 4 + 16
    counted = "copies" in sets.columns
    cell = F.struct(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    places = (sized.join(weights, F.col("component") == F.col("of"))
              .withColumn("blocks", F.expr(f"int(weight div {TASK_SHINGLES} + 1)"))
              .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("cluster", F.xxhash64(F.col("component"), cell))
              .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("component", F.lit(groups))).otherwise(F.col("cluster")))
              .select("node", "cluster", "task", F.signum(F.col("block") - F.col("other")).cast("int").alias("side")))
    dealt = (places.join(sets, F.col("node") == F.col("set_key"))
             .select("task", "cluster", "set_key", "size", "tokens", *(["side", "copies"] if counted else [])))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("set_key", "ascending")])
        cluster, key, size = (table.column(name).to_numpy() for name in ("cluster", "set_key", "size"))
        held = table.column("tokens").combine_chunks()
        held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
        starts, tokens = held.offsets.to_numpy(), held.values.to_numpy()
        label, links = np.empty(len(key), np.int64), np.zeros(len(key), np.int64)
        if counted:
            side, copies = table.column("side").to_numpy(), table.column("copies").to_numpy()
        bounds = _runs(cluster)
        for a, b in zip(bounds[:-1], bounds[1:]):
            inside = starts[a:b + 1]
            linked = _link_search(size[a:b], inside - inside[0], tokens[inside[0]:inside[-1]], least)
            label[a:b] = key[a:b][_linked_groups(b - a, linked)]
            if counted:
                links[a:b] = _linked_documents(linked, copies[a:b], side[a:b])
        told = (label != key) | (links > 0)
        return pa.table({"a": key[told], "b": label[told], "links": links[told]})

    return dealt.groupBy("task").applyInArrow(search, "a long, b long, links long")


def near_duplicates(docs: DataFrame, *, words: int = 5, least: float = 0.75, key: str = "doc_id",
                    text: str = "text", count_links: bool = False) -> DataFrame:
    """One row per document: the key, ``n_shingles`` and ``component_id``.

    With ``count_links`` there is also ``n_links``, the number of other documents
    it is linked with. That searches for every distinct set, so its time grows
    with the links in a group rather than with the group.

    Two documents are linked when their shingle sets' intersection is at least
    ``least`` of their union; ``component_id`` is the smallest key reachable by
    links. A document with fewer than ``words`` words has all of them as its only
    shingle. NULL texts and texts without words have no shingles and are linked
    with nothing, not even each other. Other columns are ignored.
    """
    share = Fraction(least).limit_denominator(1000)
    members = stored(document_sets(docs, words, key, text), "shingle-sets")
    shingles = members.agg(F.sum("size")).first()[0] or 0
    sets = stored(sets_with_shared_shingles(docs, shingles, words, share, text), "sets-with-shared-shingles")
    postings = sets.select("set_key", F.explode("rarest").alias("token"))
    first = (postings.groupBy("token").agg(F.min("set_key").alias("first"), F.count("*").alias("held"))
             .where("held > 1").withColumnRenamed("token", "of"))
    clusters = connected_components(postings.join(first, F.col("token") == F.col("of")).select("set_key", "first"))
    if count_links:
        copies = members.groupBy("set_key").agg(F.count("*").alias("copies")).withColumnRenamed("set_key", "of")
        sets = sets.join(copies, F.col("set_key") == F.col("of")).drop("of")
    links = links_in_clusters(sets, clusters, share)
    if count_links:
        links = stored(links, "links")
    linked = connected_components(links.select("a", "b"))
    grouped = members.where("size > 0").join(linked, F.col("set_key") == F.col("node"), "left")
    counts = []
    if count_links:
        others = links.groupBy("a").agg(F.sum("links").alias("links"))
        grouped = (grouped.join(others, F.col("set_key") == F.col("a"), "left")
                   .join(copies, F.col("set_key") == F.col("of")).drop("of"))
        counts = [(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")]
    grouped = grouped.select(key, "size", F.coalesce("component", "set_key").alias("group"), *counts)
    smallest = grouped.groupBy("group").agg(F.min(key).alias("component_id")).withColumnRenamed("group", "of")
    none = [F.lit(0).cast("long").alias("n_links")] if count_links else []
    return (grouped.join(smallest, F.col("group") == F.col("of"))
            .select(key, F.col("size").alias("n_shingles"), "component_id", *(["n_links"] if count_links else []))
            .union(members.where("size = 0").select(key, "size", key, *none)))
