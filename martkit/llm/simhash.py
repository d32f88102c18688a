"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints within a
few bits of each other are found by a self-join of a binary trie: pairs of nodes
are walked down together, adding up the bits in which their paths differ, and a
pair is left as soon as the sum exceeds the limit.

The trie is dealt over the cluster by exact bit blocks. With two differing bits
allowed, two of any four blocks of 16 bits are equal, so each pair of near
fingerprints meets in a subtrie that starts with some two blocks. A subtrie with
very many fingerprints is divided again by the same argument; what is left to
one task is then bounded by the number of bits that can still differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import map_rows, stored

SEED = 42
#: Fingerprints in one subtrie before it is divided again.
SUBTRIE = 200_000
#: Rows of complete subtries that are walked at once.
TOGETHER = 1 << 16
#: Node pairs handled at a time while walking a trie.
FRONTIER = 1 << 19


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of lower-cased (A-Z) word shingles, as a signed 64-bit number."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``fp`` for every row; 0 for a text without words."""

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            yield [*(batch[k] for k in keep), [fingerprint(t, shingle) for t in batch["__text"]]]

    types = dict(docs.select(*keep).dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keep), "fp bigint"])
    return map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)


def gathered(fp: Column, blocks: tuple[int, ...]) -> Column:
    """The 64 bits of ``fp`` with the bits numbered in ``blocks`` (start, size) first."""
    out, filled = F.lit(0).cast("bigint"), 64
    for start, size in blocks:
        filled -= size
        part = F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << size) - 1).cast("bigint"))
        out = out.bitwiseOR(F.shiftleft(part, filled))
    return out


def near_in_trie(values: np.ndarray, prefix: int, limit: int) -> np.ndarray:
    """For sorted distinct ``values``, the smallest position linked to each.

    Only values with equal first ``prefix`` bits are compared. Links are those of
    at most ``limit`` differing bits, followed any number of times."""
    root = np.arange(len(values))

    def link(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root[:] = root[root]

    heads = values >> np.uint64(64 - prefix)
    low = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1])))
    high = np.concatenate((low[1:], [len(values)]))
    several = high - low > 1
    low, high = low[several], high[several]
    stack = [(63 - prefix, low, high, low, high, np.zeros(len(low), np.int64))]
    while stack:
        bit, a0, a1, b0, b1, apart = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(bit, *(x[half:] for x in (a0, a1, b0, b1, apart))), (bit, *(x[:half] for x in (a0, a1, b0, b1, apart)))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(values[x] ^ values[y]) <= limit
        link(x[near], y[near])
        a0, a1, b0, b1, apart = (v[~single] for v in (a0, a1, b0, b1, apart))
        if not len(a0) or bit < 0:
            continue
        one = np.uint64(1 << bit)
        above = ~np.uint64((1 << (bit + 1)) - 1)
        a = np.searchsorted(values, (values[a0] & above) | one)
        b = np.searchsorted(values, (values[b0] & above) | one)
        same = a0 == b0
        pairs = [(a0, a, b0, b, apart), (a, a1, b, b1, apart), (a0, a, b, b1, apart + 1)]
        pairs.append(tuple(v[~same] for v in (a, a1, b0, b, apart + 1)))
        a0, a1, b0, b1, apart = (np.concatenate(v) for v in zip(*pairs))
        worth = (a1 > a0) & (b1 > b0) & (apart <= limit) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((bit - 1, *(v[worth] for v in (a0, a1, b0, b1, apart))))
    return root


def subtrie_links(keyed: DataFrame, prefix: int, limit: int) -> DataFrame:
    """Link near fingerprints (u, v) in each subtrie of ``keyed`` (order, bits, fp).

    Rows of a subtrie share ``order`` and the first ``prefix`` bits of ``bits``.
    Each fingerprint gets at most one link, to the smallest of its cluster."""
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def links(orders: np.ndarray, bits: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        u, v = [], []
        for order in np.unique(orders):
            own = orders == order
            root = near_in_trie(bits[own], prefix, limit)
            linked = np.flatnonzero(root != np.arange(len(root)))
            u.append(fps[own][linked])
            v.append(fps[own][root[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (u, v)], schema=schema)

    def run(batches):
        held, rows = [], 0

        def together():
            out = [np.concatenate(x) for x in zip(*held)]
            head = out[1] >> np.uint64(64 - prefix)
            return out, int(np.argmax((out[0] == out[0][-1]) & (head == head[-1])))

        for batch in batches:
            held.append([batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()])
            rows += batch.num_rows
            if rows >= TOGETHER:  # all but the last subtrie are complete
                columns, whole = together()
                if whole:
                    yield links(*(x[:whole] for x in columns))
                held, rows = [[x[whole:] for x in columns]], 0
        if held:
            yield links(*together()[0])

    unsigned = F.col("bits").bitwiseXOR(F.lit(-(1 << 63)))
    head = F.shiftrightunsigned("bits", 64 - prefix)
    dealt = keyed.repartition("order", head).sortWithinPartitions("order", unsigned).select("order", "bits", "fp")
    return dealt.mapInArrow(run, "u bigint, v bigint")


def near_pairs(distinct: DataFrame, limit: int) -> DataFrame:
    """Links (u, v) that connect all distinct ``fp`` within ``limit`` bits of each other."""
    count = limit + 2
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
    orders = []
    for equal in combinations(range(count), 2):
        rest = [b for i, b in enumerate(blocks) if i not in equal]
        orders.append([*(blocks[i] for i in equal), *rest])
    prefix = min(o[0][1] + o[1][1] for o in orders)
    keyed = distinct.select(
        F.posexplode(F.array(*(gathered(F.col("fp"), tuple(o)) for o in orders))).alias("order", "bits"), "fp"
    )
    head = F.shiftrightunsigned("bits", 64 - prefix)
    full = keyed.groupBy("order", head.alias("head")).count().where(F.col("count") > SUBTRIE).select("order", "head").withColumn("full", F.lit(True))
    full = full.withColumnRenamed("order", "__order")
    marked = keyed.join(full, (F.col("order") == F.col("__order")) & (head == F.col("head")), "left").select("order", "bits", "fp", F.coalesce("full", F.lit(False)).alias("full"))
    small = subtrie_links(marked.where(~F.col("full")), prefix, limit)
    # The bits after the prefix again fall into limit + 1 blocks, one of which is equal.
    left = 64 - prefix
    cuts = [round(left * i / (limit + 1)) for i in range(limit + 2)]
    inner = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
    again = []
    for i, block in enumerate(inner):
        again.append(gathered(F.col("bits"), ((left, prefix), block, *(b for j, b in enumerate(inner) if j != i))))
    divided = marked.where("full").select("order", "fp", F.posexplode(F.array(*again)).alias("part", "bits"))
    divided = divided.select((F.col("order") * (limit + 1) + F.col("part")).alias("order"), "bits", "fp")
    large = subtrie_links(divided, prefix + min(b[1] for b in inner), limit)
    return small.unionAll(large)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (u, v): each linked value ``u`` with the
    smallest value ``v`` that it reaches.

    Alternates two steps until nothing changes: every value passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links shrink
    to stars without any task holding all neighbours of a value."""
    links = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "components")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m")).select("w", F.least("w", "m").alias("m"))
        large = both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "components")
        least = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("w"))
        links = stored(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(small.select("u", F.col("m").alias("v"))).where("u != v").distinct(),
            "components",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = ("doc_id",), shingle: int = 3, limit: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the ``keep`` columns, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``: the smallest id among the documents that can be reached
    over links of at most ``limit`` differing bits, and ``first``: true for one
    row of each group, one with that id. Texts without words (null, empty or
    blank) have fingerprint 0 and are linked like any others. Null ids come last.
    Repeated rows stay repeated; an empty table gives an empty result."""
    columns = [*keep, "__id"]
    marked = fingerprints(docs.select(*keep, F.col(doc_id).alias("__id"), F.col(text).alias("__t")), "__t", shingle, tuple(columns))
    marked = stored(marked.withColumn("__row", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("__id").isNull().alias("unnamed"), F.col("__id").alias("id"), F.col("__row").alias("row"))
    distinct = stored(marked.groupBy("fp").agg(F.min(order).alias("least")), "fingerprints")
    groups = components(near_pairs(distinct.select("fp"), limit))
    named = distinct.join(groups, F.col("fp") == F.col("u"), "left").select("fp", "least", F.coalesce("v", "fp").alias("root"))
    named = stored(named, "fingerprints")
    firsts = named.groupBy("root").agg(F.min("least").alias("of_group"))
    labels = named.join(firsts, "root").select(F.col("fp").alias("__fp"), "of_group")
    return marked.join(labels, F.col("fp") == F.col("__fp")).select(
        *keep,
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("of_group.id").alias("component_id"),
        (F.col("__row") == F.col("of_group.row")).alias("first"),
    )
