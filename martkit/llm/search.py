"""Exact top-k inner-product search with an impact-ordered index.

Vectors of whole numbers are indexed in slices. The postings of a dimension are
cut into segments of equal impact, the quantised size of the component, and all
segments are processed from the highest impact down, each for a block of
queries at once. At certain impacts the rest of each vector, whose length is
known, gives a bound on every score. Once few vectors can still be among the
best, processing stops and those are scored exactly. The bounds are proofs, so
no result is ever missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import stored

#: Vectors in a slice of the index, and queries in a block.
SLICE, BLOCK = 8192, 256
#: Share of the pairs that may be left for exact scoring when processing stops.
POSSIBLE = 0.03
#: Impact levels that the largest component is quantised to.
LEVELS = 32


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a vector that has a null or
    non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


class Segments:
    """Postings of one slice: (impact, dimension, vectors, components), highest impact first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        top = int(np.abs(vectors).max(initial=1)) or 1
        level = np.abs(vectors) * LEVELS // (top + 1)
        self.lists: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for dimension in range(vectors.shape[1]):
            order = np.argsort(-level[:, dimension], kind="stable")
            ordered = level[order, dimension]
            for impact in np.unique(ordered):
                a, b = np.searchsorted(-ordered, [-impact, -impact + 1])
                self.lists.append((int(impact), dimension, order[a:b], vectors[order[a:b], dimension]))
        self.lists.sort(key=lambda x: (-x[0], x[1]))
        squares = vectors.astype(np.float64) ** 2
        #: Length of the part of each vector that lies below an impact.
        self.rest = [np.sqrt(np.where(level < impact, squares, 0).sum(axis=1)) for impact in range(LEVELS)]

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of all pairs that can be among the k best of a query."""
        sums = np.zeros((len(self.vectors), len(queries)), np.float32 if self._exact(queries) else np.float64)
        weights = np.ascontiguousarray(queries.T.astype(sums.dtype))
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        at = 0
        possible = np.ones(sums.shape, bool)
        for impact in range(LEVELS - 1, -1, -1):
            while at < len(self.lists) and self.lists[at][0] == impact:
                _, dimension, rows, values = self.lists[at]
                sums[rows] += values[:, None].astype(sums.dtype) * weights[dimension]
                at += 1
            if impact in (4, 3, 2, 1, 0):
                slack = self.rest[impact][:, None] * lengths + 1
                low = sums - slack
                if len(low) > k:
                    least = np.partition(low, len(low) - k, axis=0)[len(low) - k]
                    possible = sums + slack >= least
                if possible.mean() <= POSSIBLE:
                    break
        vector, query = np.nonzero(possible)
        scores = np.empty(len(vector), np.int64)
        for a in range(0, len(vector), 1 << 16):
            part = slice(a, a + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", self.vectors[vector[part]], queries[query[part]])
        return query, vector, scores

    def _exact(self, queries: np.ndarray) -> bool:
        """Whether 32-bit sums hold every partial score without rounding."""
        most = np.abs(self.vectors).sum(axis=1).max(initial=0) * np.abs(queries).max(initial=0)
        return int(most) < 1 << 24


def packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors (id, v) in rows of about ``size``: ids, components and their number."""
    groups = max(1, -(-vectors.count() // size))
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias(name), "id", "v")
    schema = pa.schema([(name, pa.int64()), ("ids", pa.binary()), ("values", pa.binary()), ("width", pa.int32())])

    def run(key, table):
        rows = table.column("v").to_pylist()
        width = max(1, *map(len, rows))
        values = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            values[i, : len(row)] = row
        ids = table.column("id").to_numpy().astype(np.int64)
        return pa.table([[key[0].as_py()], [ids.tobytes()], [values.tobytes()], [width]], schema=schema)

    return dealt.groupBy(name).applyInArrow(run, f"{name} bigint, ids binary, values binary, width int")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, vector: str = "embedding", vec_id: str = "vec_id", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    Components count as floor(scale * x). Queries are the rows with ``is_query``;
    all rows but those with the query's own id are candidates. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller id. Rows whose vector
    or id is null, or that hold a null or non-finite component, take no part;
    shorter vectors count as filled up with zeros. Repeated rows count once."""
    usable = vectors.select(F.col(vec_id).alias("id"), whole_numbers(F.col(vector), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    usable = stored(usable.where("id is not null and v is not null").dropDuplicates(["id"]), "search")
    index = stored(packed(usable, SLICE, "slice"), "search")
    blocks = stored(packed(usable.where("asked"), BLOCK, "block"), "search")
    # Every block of queries meets every slice of the index once.
    last = blocks.agg(F.max("block")).first()[0] or 0
    slices = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint"))))
    slices = slices.repartition(4 * vectors.sparkSession.sparkContext.defaultParallelism, "slice", "block")
    pairs = slices.join(blocks.select("block", F.col("ids").alias("query_ids"), F.col("values").alias("queries"), F.col("width").alias("query_width")), "block")
    result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                values = np.frombuffer(row["values"], np.int64).reshape(-1, row["width"])
                queries = np.frombuffer(row["queries"], np.int64).reshape(-1, row["query_width"])
                width = max(row["width"], row["query_width"])
                values, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (values, queries))
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                query, found, scores = Segments(values).best(queries, k + 1)
                other = ids[found] != query_ids[query]
                query, found, scores = query[other], ids[found[other]], scores[other]
                order = np.lexsort((found, -scores, query))
                query, found, scores = query[order], found[order], scores[order]
                first = np.searchsorted(query, query)
                top = np.arange(len(query)) - first < k
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query[top]]), pa.array(found[top]), pa.array(scores[top])], schema=result)

    near = pairs.select("ids", "values", "width", "query_ids", "queries", "query_width").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
