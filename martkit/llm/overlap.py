"""Documents that share nearly all of their word sequences.

A document counts as its set of shingles (sequences of a few words). Two sets are
linked if their intersection is a given share of their union or more; groups are
what can be reached over links.

Which sets can be linked at all is found without comparing any. Linked sets of
similar size differ in at most k shingles, so of k + 1 parts that hashing divides
them into, one is equal in both. Sets with an equal part fall into one cluster.

Within a cluster, links come from inverted lists: for each shingle the sets that hold
it. A set looks for those that occur on as many of its own lists as the required
overlap. Short lists are merged through a heap; the longest, too few to reach the
overlap alone, are only probed by binary search for the sets that the others leave.
Sets that are already in the group do not come up again, so copies cost little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import map_rows, ship, stored
from martkit.llm.simhash import components

#: Shingles of one cluster that a task holds; larger clusters are divided.
HELD = 8_000_000
#: How much dearer a merged entry is than a probed one, in steps of a binary search.
MERGE_COST = 0.01
#: Pairs of a list and a set that are probed at once.
PROBED = 1 << 20
#: Bits of the filter for documents whose sets are needed; 2 MB at any input size.
FILTER = 1 << 24


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text, A-Z as a-z."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - words_each + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(words_each, len(words)) - 1 :].tolist())
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, last))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def size_class(size: int, share: int) -> tuple[int, int, int]:
    """Number of the class of ``size``, its largest size, and that of the next class.

    Linked sets are of one class or of neighbouring ones."""
    number, largest = 0, 1
    while largest < size:
        number, largest = number + 1, max(largest + 1, largest * 100 // share)
    return number, largest, max(largest + 1, largest * 100 // share)


def part_hashes(shingles: np.ndarray, share: int) -> np.ndarray:
    """Hashes of the parts of a set, one of which any linked set has as well.

    An empty part says little. It is replaced by its combinations with the parts of
    a second division, one of which is also equal."""
    if not len(shingles):
        return shingles
    number, *largest = size_class(len(shingles), share)
    found = []
    for scheme, most in enumerate(largest, number):
        count = 2 * most * (100 - share) // (100 + share) + 1

        def sums(seed: int, count: int = count, scheme: int = scheme) -> tuple[np.ndarray, np.ndarray]:
            own = mixed(shingles + np.uint64(seed))
            part = ((own >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            part, own = part[order], mixed(own[order])
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            total = np.zeros(count, np.uint64)
            total[part[first]] = np.add.reduceat(own, first)
            filled = np.zeros(count, bool)
            filled[part[first]] = True
            return mixed(total + mixed(np.arange(count, dtype=np.uint64) + np.uint64(scheme << 32))), filled

        parts, filled = sums(1)
        found.append(parts[filled])
        if not filled.all():
            again, _ = sums(2)
            found += [mixed(again ^ empty) for empty in parts[~filled]]
    return np.concatenate(found)


class Lists:
    """Inverted lists of the ``members`` among ``sets``."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        owner = np.repeat(members, [len(sets[i]) for i in members])
        shingles = np.concatenate([sets[i] for i in members]) if len(members) else np.zeros(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        shingles, self.owner = shingles[order], owner[order]
        first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1]))) if len(shingles) else np.zeros(0, int)
        self.shingles, self.bounds = shingles[first], np.append(first, len(shingles))
        #: Entries by list and owner, in order, for binary search.
        self.width = len(sets)
        self.entries = np.repeat(np.arange(len(first)), np.diff(self.bounds)) * self.width + self.owner

    def overlapping(self, own: np.ndarray, sizes: np.ndarray, share: int) -> np.ndarray:
        """The members whose overlap with the set ``own`` is large enough."""
        place = np.searchsorted(self.shingles, own)
        within, place = own[place < len(self.shingles)], place[place < len(self.shingles)]
        place = place[self.shingles[place] == within]
        required = -(-share * len(own) // 100)
        if len(place) < required:
            return np.zeros(0, int)
        lengths = self.bounds[place + 1] - self.bounds[place]
        order = np.argsort(lengths, kind="stable")
        longest = int(lengths[order[-1]])
        aside = min(required - 1, int(required / (MERGE_COST * log2(longest + 1) + 1)))
        short, long = place[order[: len(place) - aside]], place[order[len(place) - aside :]]
        merged = merge(*(self.owner[self.bounds[p] : self.bounds[p + 1]].tolist() for p in short))
        counted = [(member, n) for member, n in ((m, sum(1 for _ in g)) for m, g in groupby(merged)) if n >= required - aside]
        if not counted:
            return np.zeros(0, int)
        members, overlap = np.array(counted).T
        step = max(1, PROBED // len(members))
        for at in range(0, len(long), step):
            wanted = long[at : at + step, None] * self.width + members
            found = np.searchsorted(self.entries, wanted)
            overlap = overlap + (self.entries[np.minimum(found, len(self.entries) - 1)] == wanted).sum(axis=0)
        return members[100 * overlap >= share * (len(own) + sizes[members] - overlap)]


def linked(sets: list[np.ndarray], share: int) -> Iterator[tuple[int, int]]:
    """Each set that is in a group with earlier ones, with the first of that group."""
    sizes = np.array([len(s) for s in sets])
    left = np.ones(len(sets), bool)
    lists, listed = None, 0
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            if lists is None or 2 * left.sum() < listed:
                lists, listed = Lists(sets, np.flatnonzero(left)), int(left.sum())
            found = lists.overlapping(sets[at], sizes, share)
            found = found[left[found]].tolist()
            left[found] = False
            reached += found
            yield from ((f, start) for f in found)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The bits, numbered by remainder, of all numbers in the column ``hash``."""
    place = F.pmod("hash", F.lit(FILTER)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(FILTER // 8, np.uint8)
    for part in parts.collect():
        bits = np.frombuffer(part.bits, np.uint8)
        found[(part["at"] - 1) * len(bits) :][: len(bits)] = bits
    return found


def cluster_links(sets: DataFrame, share: int) -> DataFrame:
    """Groups within each ``cluster`` of rows (cluster, u, shingles): every ``u`` but
    the smallest of its group, with that as ``v``."""
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def run(batches):
        own, ids, held = None, [], []

        def links():
            pairs = np.array(list(linked(held, share)), np.int64).reshape(-1, 2)
            numbers = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(numbers[pairs[:, 0]]), pa.array(numbers[pairs[:, 1]])], schema=schema)

        for batch in batches:
            for cluster, u, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if cluster != own:
                    if len(ids) > 1:
                        yield links()
                    own, ids, held = cluster, [], []
                if not ids or ids[-1] != u:
                    ids.append(u)
                    held.append(np.frombuffer(shingles, np.uint64))
        if len(ids) > 1:
            yield links()

    dealt = sets.select("cluster", "u", "shingles").repartition("cluster").sortWithinPartitions("cluster", "u")
    return dealt.mapInArrow(run, "u bigint, v bigint")


def divided_links(sets: DataFrame, share: int) -> DataFrame:
    """Links within clusters that are too large for one task.

    A cluster (root, slices) is cut into slices. Each is searched together with the
    first one; copies of one text are all linked by that. Only sets outside the
    cluster's largest group are then searched for in every slice, in blocks."""
    sliced = stored(sets.withColumn("slice", F.pmod(F.xxhash64("u"), F.col("slices"))), "overlap")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))

    def grouped(rows: DataFrame, *numbers: str) -> DataFrame:
        return rows.select(F.concat_ws(":", "root", *numbers).alias("cluster"), "u", "shingles")

    first = sliced.where("slice = 0 and slices > 1").withColumn("slice", every).where("slice > 0")
    links = stored(cluster_links(grouped(sliced, "slice").unionAll(grouped(first, "slice")), share), "overlap")
    groups = components(links).select(F.col("u").alias("member"), "v")
    labelled = sliced.select("root", "u", "slices").join(groups, F.col("u") == F.col("member"), "left").select("root", "slices", "u", F.coalesce("v", "u").alias("v"))
    labelled = stored(labelled, "overlap")
    largest = labelled.groupBy("root", "v").count().groupBy("root").agg(F.max_by("v", F.struct("count", "v")).alias("largest"))
    outside = labelled.join(largest, "root").where("v != largest")
    blocks = outside.groupBy("root").agg(F.count("*").alias("outside"))
    sizes = labelled.groupBy("root").agg(F.count("*").alias("all"))
    blocks = blocks.join(sizes, "root").join(labelled.select("root", "slices").distinct(), "root")
    blocks = blocks.select("root", F.ceil(F.col("outside") * F.col("slices") / F.col("all")).alias("blocks"))
    wanted = sliced.join(outside.select("u"), "u").join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("u", F.lit(1)), F.col("blocks")))
    searched = sliced.join(blocks, "root").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    both = grouped(wanted.withColumn("slice", every), "slice", "block").unionAll(grouped(searched, "slice", "block"))
    return links.unionAll(cluster_links(both, share))


def overlap_groups(docs: DataFrame, words_each: int = 5, share: int = 80, text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``share`` percent or more.

    Returns the ``keep`` columns, ``n_shingles`` (size of the set) and
    ``component_id``: the smallest id that can be reached over links, the document's
    own included. A text with fewer than ``words_each`` words is one shingle. Null,
    empty and blank texts have none and are linked with nothing. Repeated rows stay;
    null ids come last. An empty table gives an empty result."""

    def measure(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            sets = [shingle_set(t, words_each) for t in batch["text"]]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            parts = [part_hashes(s, share).view(np.int64) for s in sets]
            yield batch["kept"], batch["id"], batch["hash"], [len(s) for s in sets], keys, parts

    rows = docs.select(F.struct(*keep).alias("kept"), F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("hash"), F.col(text).alias("text"))
    types = dict(rows.dtypes)
    schema = f"kept {types['kept']}, id {types['id']}, hash bigint, n bigint, key binary, parts array<bigint>"
    measured = stored(map_rows(rows, measure, schema), "overlap")

    # Equal sets count once; one of their documents stands for all.
    least = F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash")
    distinct = measured.where("key is not null").groupBy("key").agg(F.min(least).alias("least"), F.any_value("n").alias("n"), F.any_value("parts").alias("parts"))
    distinct = stored(distinct.withColumn("u", F.monotonically_increasing_id()), "overlap")
    parts = distinct.select("u", F.explode("parts").alias("part"))
    smallest = F.min("u").over(Window.partitionBy("part"))
    clusters = components(parts.withColumn("v", smallest).where("u != v").select("u", "v"))
    members = clusters.unionAll(clusters.select(F.col("v").alias("u"), "v").distinct()).withColumnsRenamed({"u": "member", "v": "root"})
    members = distinct.join(members, F.col("u") == F.col("member")).select("u", "root", "n", "key", "least")
    totals = members.groupBy("root").agg(F.ceil(F.sum("n") / HELD).alias("slices"))
    members = stored(members.join(totals, "root"), "overlap")

    # Most documents are in no cluster. A filter leaves them out before any text moves.
    wanted = ship(docs.sparkSession, hash_filter(members.select("least.hash")))

    def sets_of(batches: Iterator[dict]) -> Iterator[tuple]:
        bits = wanted()
        for batch in batches:
            place = np.array(batch["hash"], np.int64) % FILTER
            chosen = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            sets = [shingle_set(batch["text"][i], words_each).tobytes() for i in chosen]
            yield [batch["hash"][i] for i in chosen], [hashlib.blake2b(s, digest_size=16).digest() for s in sets], sets

    found = map_rows(rows.select("hash", "text"), sets_of, "hash bigint, of binary, shingles binary")
    chosen = members.select("root", "slices", "u", "key", F.col("least.hash").alias("as"))
    sets = found.join(chosen, (F.col("hash") == F.col("as")) & (F.col("of") == F.col("key"))).select("root", "slices", "u", "shingles")
    sets = stored(sets, "overlap")
    groups = cluster_links(sets.where("slices = 1").withColumn("cluster", F.col("root")), share)
    if not members.where("slices > 1").isEmpty():
        groups = groups.unionAll(components(divided_links(sets.where("slices > 1"), share)))
    named = distinct.select("u", "key", "least").join(groups.select(F.col("u").alias("linked"), "v"), F.col("u") == F.col("linked"), "left")
    named = stored(named.select("key", "least", F.coalesce("v", "u").alias("root")), "overlap")
    firsts = named.groupBy("root").agg(F.min("least").alias("first"))
    labels = named.join(firsts, "root").select(F.col("key").alias("of"), F.col("first.id").alias("component_id"))
    found = measured.join(labels, F.col("key") == F.col("of"), "left")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select("kept.*", F.col("n").alias("n_shingles"), component.alias("component_id"))
