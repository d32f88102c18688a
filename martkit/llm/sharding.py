"""Shards of equal bytes by Karmarkar-Karp differencing.

Copies of a text form a group that stays in one shard. A partial partition deals
some groups over all shards; at first there is one for each group. Time and
again the two with the largest spread between their fullest and emptiest shard
are combined, the fullest of one with the emptiest of the other, until a single
one is left.

Tasks combine the groups of random buckets. Their results are again partial
partitions, which the next level combines, so no task and no driver sees all.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import stored

#: Groups, or partial partitions of a lower level, that one task combines.
BUCKET, FAN_IN = 20_000, 1_000
#: A group over its fair share of a shard is cut into parts of this share of one.
PART = 0.25


def difference(partials: list[list[tuple[int, list]]], shards: int) -> list[tuple[int, list]]:
    """Combine partial partitions into one.

    A partial partition is a list of (size, members) with the largest first; bins
    that are left out are empty."""

    def spread(bins: list) -> int:
        return bins[0][0] - (bins[-1][0] if len(bins) == shards else 0)

    heap = [(-spread(bins), number, bins) for number, bins in enumerate(partials)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        combined = first[: shards - len(second)]
        paired = first[shards - len(second) :]
        combined += second[: len(second) - len(paired)]
        for (size, members), (other, others) in zip(paired, reversed(second)):
            if len(members) < len(others):
                members, others = others, members
            members.extend(others)
            combined.append((size + other, members))
        combined.sort(key=lambda b: -b[0])
        number += 1
        heapq.heappush(heap, (-spread(combined), number, combined))
    return heap[0][2]


def combine(partials: DataFrame, shards: int) -> DataFrame:
    """One partial partition per ``bucket``.

    ``partials`` holds (bucket, partial, bin, bytes); the result maps each
    (bucket, partial, bin) to its ``place`` in the bucket's partition."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["partial", "bytes", "bin"], ascending=[True, False, True], ignore_index=True)
        inputs: dict[int, list] = {}
        for at, (partial, size) in enumerate(zip(rows["partial"].tolist(), rows["bytes"].tolist())):
            inputs.setdefault(partial, []).append((size, [at]))
        place = [0] * len(rows)
        for k, (_, members) in enumerate(difference(list(inputs.values()), shards)):
            for at in members:
                place[at] = k
        return rows.assign(place=place)[["bucket", "partial", "bin", "bytes", "place"]]

    return partials.groupBy("bucket").applyInPandas(run, "bucket bigint, partial bigint, bin int, bytes bigint, place int")


def assign(groups: DataFrame, shards: int) -> DataFrame:
    """A ``shard`` for each row of ``groups`` (item: a unique number, bytes)."""
    buckets = max(1, round(groups.count() / BUCKET))
    level = groups.select(F.pmod(F.xxhash64("item"), F.lit(buckets)).alias("bucket"), F.col("item").alias("partial"), F.lit(0).alias("bin"), "bytes")
    first = placed = stored(combine(level, shards), "sharding")
    upper = []
    while buckets > 1:
        sums = placed.groupBy("bucket", "place").agg(F.sum("bytes").alias("bytes"))
        buckets = -(-buckets // FAN_IN)
        level = sums.select(F.pmod("bucket", F.lit(buckets)).alias("bucket"), F.col("bucket").alias("partial"), F.col("place").alias("bin"), "bytes")
        placed = stored(combine(level, shards), "sharding")
        upper.append(placed)
    found = first.select(F.col("partial").alias("item"), "bucket", F.col("place").alias("shard"))
    for level in upper:
        above = level.select(F.col("partial").alias("bucket"), F.col("bin").alias("shard"), F.col("bucket").alias("__up"), "place")
        found = found.join(above, ["bucket", "shard"]).select("item", F.col("__up").alias("bucket"), F.col("place").alias("shard"))
    return found.select("item", "shard")


def shard_documents(docs: DataFrame, shards: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",), overhead: int = 8) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes.

    A document takes the UTF-8 bytes of its text and ``overhead``. Equal texts stay
    together, unless their bytes exceed a fair share of a shard; such a group is
    cut into parts. Returns the ``keep`` columns, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, a gapless number from 0 in the shard. Null texts form
    a group of empty ones."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        *keep,
        (F.octet_length(value) + overhead).cast("bigint").alias("size"),
        F.crc32(F.encode(value, "UTF-8")).alias("text_crc32"),
        F.xxhash64(value).alias("__hash"),
        F.monotonically_increasing_id().alias("__row"),
    )
    rows = stored(rows, "sharding")
    group = ["__hash", "text_crc32", "size"]
    share = rows.agg(F.sum("size")).first()[0] or 0
    together = rows.groupBy(*group).agg(F.count("*").alias("copies"))
    parts = F.ceil(F.col("copies") * F.col("size") / F.lit(max(1.0, PART * share / shards)))
    large = together.where(F.col("copies") * F.col("size") > F.lit(share / shards)).select(*group, parts.alias("parts"))
    part = F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("__row"), F.col("parts")))
    # The bytes of few groups exceed a shard's share: fewer than there are shards.
    rows = rows.join(F.broadcast(large), group, "left").withColumn("__part", part.cast("bigint")).drop("parts")
    item = F.xxhash64(*group, "__part")
    items = stored(rows.groupBy(item.alias("item")).agg(F.sum("size").alias("bytes")), "sharding")
    placed = assign(items, shards).withColumnRenamed("item", "__item")
    # Slots count on from the rows that earlier slices of a shard have.
    slices = max(1, round(rows.count() / BUCKET))
    dealt = rows.join(placed, item == F.col("__item")).select(*keep, "size", "text_crc32", "shard", "__row", F.pmod(F.xxhash64("__row"), F.lit(slices)).alias("__slice"))
    dealt = stored(dealt, "sharding")
    before = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "__slice").agg(F.count("*").alias("n")).select(
        F.col("shard").alias("__shard"), F.col("__slice").alias("__of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")
    )
    here = F.row_number().over(Window.partitionBy("shard", "__slice").orderBy("__row")) - 1
    numbered = dealt.withColumn("__here", here).join(starts, (F.col("shard") == F.col("__shard")) & (F.col("__slice") == F.col("__of")))
    return numbered.select(*keep, "size", "text_crc32", "shard", (F.col("__start") + F.col("__here")).cast("bigint").alias("slot"))
