"""Assign records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.numbering import with_slots


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard in which ``key`` draws the best ticket.

    Every shard draws a uniform number for the key from a hash of the key and
    the shard's index; ``-log(draw) / weight`` is smallest in a shard with
    probability proportional to its weight. A shard's draw depends on no other
    shard, so adding one only takes the keys that it wins. NULL keys share one
    shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    tickets = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(2**53))
        tickets.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("ticket"), F.lit(shard).alias("shard")))
    return F.least(*tickets)["shard"] if len(tickets) > 1 else F.lit(0)


def assign_shards(docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard and its place in the shard.

    Columns: the key, ``size`` (UTF-8 bytes of the text plus 8 for the key),
    ``text_crc32``, ``law`` (``key``: only key and shard count decide),
    ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``, the
    shard with one more shard in use. NULL and empty texts have size 8 and the
    checksum of the empty text; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col(key), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(rows, "shard", F.col(key)).select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
