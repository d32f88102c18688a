"""Short codes for vectors, learned and assigned in whole numbers only.

Each vector is cut into equal consecutive parts, and each part position has a
codebook of a few entries. A vector's code names the nearest entry for each of
its parts. All arithmetic is exact, so any cluster gives the same codes.

The nearest entry is found in another basis. A Walsh-Hadamard transform keeps
distances, up to a known factor, and gathers most of them in its first
components when these are taken in order of their number of sign changes. Squared
differences are added up in that order, and an entry is dropped as soon as its
sum exceeds the distance to an entry already measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import stored
from martkit.llm.search import whole_numbers

#: Vectors that are compared with a codebook at once.
TOGETHER = 8192
#: Transformed components up to this size can be squared and summed in 64 bits.
SMALL = 1 << 26


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, filled up with zeros to a power of two.

    Components come in sequency order: by their number of sign changes."""
    count, size = rows.shape
    width = 1 << max(0, size - 1).bit_length()
    out = np.concatenate([rows, np.zeros((count, width - size), rows.dtype)], axis=1)
    signs = np.ones((1, 1), np.int64)
    half = 1
    while half < width:
        pairs = out.reshape(count, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    return out[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of the nearest ``entries``, and its squared distance.

    Both arguments are rows of whole numbers of equal length."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) * parts.shape[1] > SMALL:
        parts, entries = parts.astype(object), entries.astype(object)  # whole numbers of any size
    parts, entries = walsh_hadamard(parts), walsh_hadamard(entries)
    width = parts.shape[1]
    sums = (parts[:, :1] - entries[None, :, 0]) ** 2
    # One entry, the most promising by the first component, is measured in full.
    guess = np.argmin(sums, axis=1)
    best = ((parts - entries[guess]) ** 2).sum(axis=1)
    numbers = np.arange(len(entries))
    open_ = (sums < best[:, None]) | ((sums == best[:, None]) & (numbers < guess[:, None]))
    open_[np.arange(len(parts)), guess] = False
    row, entry = np.nonzero(open_)
    so_far = sums[row, entry]
    done = 1
    while done < width and len(row):
        step = slice(done, 2 * done)
        so_far = so_far + ((parts[row, step] - entries[entry, step]) ** 2).sum(axis=1)
        left = (so_far < best[row]) | ((so_far == best[row]) & (entry < guess[row]))
        row, entry, so_far = row[left], entry[left], so_far[left]
        done *= 2
    # What is left beats the measured entry; the least of it wins, then the first.
    order = np.lexsort((entry, so_far.astype(np.int64) if so_far.dtype != object else _ranks(so_far), row))
    row, entry, so_far = row[order], entry[order], so_far[order]
    first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1]))) if len(row) else np.zeros(0, int)
    guess[row[first]], best[row[first]] = entry[first], so_far[first]
    return guess, best // width


def _ranks(values: np.ndarray) -> np.ndarray:
    """Order of whole numbers of any size, as small numbers."""
    place = {v: i for i, v in enumerate(sorted(set(values.tolist())))}
    return np.fromiter((place[v] for v in values.tolist()), np.int64, len(values))


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows with column ``v`` in blocks, and ``v`` as a matrix filled up with zeros."""

    def block(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        lists = table.column("v").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        values = lists.flatten().to_numpy()
        if (sizes == width).all():
            return table, values.reshape(-1, width)
        out = np.zeros((len(sizes), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = values
        return table, out

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TOGETHER:
            yield block(held)
            held, rows = [], 0
    if rows:
        yield block(held)


def learn_codebooks(vectors: DataFrame, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) for vectors (id, v) of ``width`` components.

    They start as the vectors with the smallest ids. Each round replaces an entry
    by the rounded-down mean of the parts nearest to it. Tasks add up their own
    vectors; only sums per entry leave them."""
    size = width // parts
    first = vectors.orderBy(F.col("id").isNull(), "id", "v").limit(entries).collect()
    start = np.zeros((len(first), width), np.int64)
    for i, row in enumerate(first):
        start[i, : len(row.v)] = row.v
    books = np.ascontiguousarray(start.reshape(len(first), parts, size).transpose(1, 0, 2))
    schema = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
    for _ in range(rounds if len(first) else 0):

        def sums(batches, books=books):
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for _, values in blocks(batches, width):
                for p in range(parts):
                    own = values[:, p * size : (p + 1) * size]
                    code, _ = nearest(own, books[p])
                    for e in np.unique(code):
                        chosen = own[code == e]
                        total[p, e] += chosen.sum(axis=0)
                        count[p, e] += len(chosen)
            p, e = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(count[p, e]), pa.array(list(total[p, e]), pa.list_(pa.int64()))], schema=schema)

        partial = vectors.select("v").mapInArrow(sums, "part int, entry int, n bigint, sums array<bigint>")
        each = partial.select("part", "entry", "n", F.posexplode("sums").alias("at", "value"))
        books = books.copy()
        means = each.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
        for row in means.collect():
            books[row.part, row.entry, row["at"]] = int(row.total) // row.n
    return books


def encode_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    keep: tuple[str, ...] = ("vec_id",),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks they refer to.

    Components count as floor(scale * x). Returns a DataFrame with the ``keep``
    columns, ``codes`` (one entry number per part) and ``error`` (squared distance
    to the entries), and the codebooks as an array (part, entry, component).

    Rows whose vector is null, or holds a null or non-finite component, are left
    out. Shorter vectors, empty ones too, count as filled up with zeros, as do all
    if their length is no multiple of ``parts``. With fewer vectors than ``entries``
    the codebooks are smaller. Repeated rows each count and stay; rows without an
    id come last. Of equally near entries the first is taken. An empty table gives
    no codes and empty codebooks."""
    usable = vectors.select(F.struct(*keep).alias("kept"), F.col(vec_id).alias("id"), whole_numbers(F.col(vector), scale).alias("v")).where("v is not null")
    usable = stored(usable, "codes")
    longest = usable.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    size = width // parts
    books = learn_codebooks(usable, width, parts, entries, rounds)
    types = dict(usable.select("kept").dtypes)["kept"]

    def assign(batches):
        for table, values in blocks(batches, width):
            found = [nearest(values[:, p * size : (p + 1) * size], books[p]) for p in range(parts)]
            codes = pa.FixedSizeListArray.from_arrays(pa.array(np.stack([c for c, _ in found], axis=1).ravel(), pa.int32()), parts).cast(pa.list_(pa.int32()))
            error = pa.array(sum(e for _, e in found).tolist(), pa.int64())
            yield from pa.table({"kept": table.column("kept"), "codes": codes, "error": error}).to_batches()

    coded = usable.select("kept", "v").mapInArrow(assign, f"kept {types}, codes array<int>, error bigint")
    return coded.select("kept.*", "codes", "error"), books
