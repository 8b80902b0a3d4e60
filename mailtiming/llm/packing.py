"""Batch documents by length with the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.numbering import with_slots


def _best_cuts(least: np.ndarray, longest: np.ndarray, count: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least padding of the first ``j`` lengths with one bucket more than in ``least``, and where that bucket begins.

    The best beginning never moves back as ``j`` grows. So every second place is
    searched only between the results of its neighbours, which are found first.
    """
    n = len(longest)
    following, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    step = 1 << (n.bit_length() - 1)
    while step:
        j = np.arange(step, n + 1, 2 * step)
        low = cut[j - step]
        high = np.minimum(np.where(j + step <= n, cut[np.minimum(j + step, n)], n), j - 1)
        width = high - low + 1
        starts = np.cumsum(width) - width
        i = np.arange(width.sum()) - np.repeat(starts - low, width)
        end = np.repeat(j, width)
        padding = least[i] + (count[end] - count[i]) * longest[end - 1] - (length[end] - length[i])
        following[j] = np.minimum.reduceat(padding, starts)
        hits = np.flatnonzero(padding == np.repeat(following[j], width))
        cut[j] = i[hits[np.searchsorted(hits, starts)]]
        step //= 2
    return following, cut


def best_boundaries(longest: np.ndarray, rows: np.ndarray, total: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    The arguments describe length classes in ascending order: the longest
    length, the number of rows and their summed length. A bucket pads each of
    its rows to its longest length.
    """
    n = len(longest)
    if not n:
        return []
    longest = longest.astype(np.float64)
    count = np.concatenate([[0], np.cumsum(rows)]).astype(np.float64)
    length = np.concatenate([[0], np.cumsum(total)]).astype(np.float64)
    least = np.append(0.0, count[1:] * longest - length[1:])
    cuts = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        least, cut = _best_cuts(least, longest, count, length)
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(longest[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def length_buckets(lengths: DataFrame, buckets: int, column: str = "length") -> list[int]:
    """The bucket boundaries with the least padding for all rows of ``lengths``.

    Every length is a class of its own. The driver receives one row for each
    that occurs: at most the square root of twice the summed lengths, such as
    250,000 for 30 GB of texts.
    """
    classes = (lengths.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("length"))
               .agg(F.count("*").alias("rows")).toArrow().sort_by("length"))
    length, rows = (classes.column(name).to_numpy() for name in ("length", "rows"))
    return best_boundaries(length, rows, length * rows, buckets)


def byte_tokens(text: Column) -> Column:
    """Tokens of a text under a byte-level vocabulary: its UTF-8 bytes and an end mark."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def pack_documents(docs: DataFrame, *, buckets: int = 32, batch_tokens: int = 131_072, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Put every document into a batch of similar lengths.

    Returns one row per document: the key, ``length`` in tokens, ``bucket``
    and ``bucket_length`` (what its rows are padded to), ``batch`` and
    ``place`` inside the bucket, and ``padding``. A batch holds as many rows
    of the bucket's length as fit ``batch_tokens``; a document longer than
    that is a batch of its own, never cut. NULL and empty texts have length 1.
    An empty table gives no rows.
    """
    rows = docs.select(F.col(key), byte_tokens(F.col(text)).alias("length"))
    bounds = length_buckets(rows, buckets)
    table = docs.sparkSession.createDataFrame(
        [(i, bound, max(1, batch_tokens // bound)) for i, bound in enumerate(bounds)],
        "bucket int, bucket_length long, capacity long")
    bucket = F.lit(0)
    for bound in bounds[:-1]:
        bucket = bucket + (F.col("length") > bound).cast("int")
    placed = with_slots(rows.withColumn("bucket", bucket), "bucket", F.col(key))
    return placed.join(F.broadcast(table), "bucket").select(
        key, "length", "bucket", "bucket_length",
        F.expr("slot div capacity").alias("batch"),
        (F.col("slot") % F.col("capacity")).alias("place"),
        (F.col("bucket_length") - F.col("length")).alias("padding"))
