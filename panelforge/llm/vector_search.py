"""Exact search for the largest inner products between vectors.

Candidates are read in waves, the longest vectors first.  Every query keeps its
k best products; what a later vector could reach is bounded by its length, and
then, step by step, by a part of the product and the lengths of what is left of
both vectors.  Vectors are turned beforehand so that their first components
carry most of their length, which makes these bounds sharp early.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import stored
from panelforge.session import fresh_folder


@dataclass(frozen=True)
class SearchSettings:
    """``k`` candidates are listed for each query.

    Components are rounded down to whole multiples of ``1 / scale``, so that products
    are whole numbers.  ``block_values`` bounds the query components that are held
    in memory at a time; each block reads the candidates once.  The turn is
    fitted on ``sample_rows`` candidates and affects speed only.  ``waves`` are the shares of the
    longest candidates after which the bounds are renewed over all tasks.
    """

    k: int = 10
    scale: int = 1024
    block_values: int = 2_000_000
    sample_rows: int = 10_000
    waves: tuple[float, ...] = (1 / 64, 1 / 8)


def whole_vector(vector: Column, scale: int) -> Column:
    """Components as whole multiples of ``1 / scale``; NULL if any is missing or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components, cut or filled up with zeros."""
    offsets = np.asarray(vectors.offsets)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    out = np.zeros((len(sizes), width), np.int64)
    used = column < width
    out[row[used], column[used]] = np.asarray(vectors.flatten())[used]
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit number."""
    a, b = queries.astype(float), vectors.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


class BestProducts:
    """The ``k`` best candidates seen so far for each of some queries.

    ``least`` holds a score for each query that a candidate must reach.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.least, self.last_id = least.copy(), np.full(len(ids), np.iinfo(np.int64).max)
        self.turned = queries @ turn
        width = queries.shape[1]
        self.cuts = sorted({0, width // 8, width // 3})
        self.rest = self._lengths(self.turned)
        self.found = np.zeros((3, 0), np.int64)  # query, candidate, score

    def _lengths(self, turned: np.ndarray) -> np.ndarray:
        """Length of what lies behind each cut."""
        return np.sqrt(np.stack([(turned[:, c:] ** 2).sum(1) for c in self.cuts]))

    def see(self, ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray) -> None:
        rest = self._lengths(turned)
        # Far above the rounding error of the turned products.
        slack = 1e-9 * self.rest[0][:, None]
        open_, part = np.arange(len(ids)), np.zeros((len(self.ids), len(ids)))
        for i, cut in enumerate(self.cuts):
            if i:
                step = slice(self.cuts[i - 1], cut)
                part = part + self.turned[:, step] @ turned[open_, step].T
            reach = part + self.rest[i][:, None] * rest[i][open_] + slack * rest[0][open_]
            able = (reach >= self.least[:, None]).any(0)
            open_, part = open_[able], part[:, able]
            if not len(open_):
                return
        score = _products(self.queries, vectors[open_])
        q, c = np.nonzero(score >= self.least[:, None])
        score, c = score[q, c], ids[open_[c]]
        new = ((score > self.least[q]) | (c < self.last_id[q])) & (c != self.ids[q])
        if new.any():
            self._keep(np.concatenate([self.found, np.stack([q[new], c[new], score[new]])], axis=1))

    def _keep(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        q, c, score = found[:, place == self.k - 1]
        self.least[q], self.last_id[q] = score, c


def _search(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """Each task's best candidates of every query: ``query`` (its number), ``vec_id`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = range(0, len(ids), 256)
        groups = [BestProducts(ids[i : i + 256], queries[i : i + 256], turn, least[i : i + 256], k) for i in starts]
        step = 64
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                part = batch.slice(first, step)
                vectors = _matrix(part.column(1), queries.shape[1])
                turned = vectors @ turn
                for group in groups:
                    group.see(np.asarray(part.column(0)), vectors, turned)
                first, step = first + step, min(2 * step, 4096)
        for start, group in zip(starts, groups):
            q, c, score = group.found
            yield pa.RecordBatch.from_arrays([pa.array(q + start), pa.array(c), pa.array(score)], ["query", "vec_id", "score"])

    return candidates.select("vec_id", "vector").mapInArrow(run, "query bigint, vec_id bigint, score bigint")


def _by_length(vectors: DataFrame, waves: tuple[float, ...]) -> list[DataFrame]:
    """The candidates in waves, longest first; each is written sorted, so that it can be read alone."""
    spark = vectors.sparkSession
    cuts = vectors.agg(F.percentile_approx("length", [1 - w for w in waves], 1000)).first()[0] or []
    wave = F.lit(0)
    for cut in cuts:
        wave = wave + (F.col("length") < cut).cast("int")
    path = fresh_folder(spark, "vectors")
    sorted_ = vectors.withColumn("wave", wave).repartitionByRange("wave", F.col("length").desc(), "vec_id")
    sorted_.sortWithinPartitions("wave", F.col("length").desc(), "vec_id").write.partitionBy("wave").parquet(path)
    table = spark.read.schema(sorted_.schema).parquet(path)
    return [table.where(F.col("wave") == w) for w in range(len(cuts) + 1)]


def top_products(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings(), id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product of
    the whole-number vectors; equal scores go by the smaller id.  A query never finds rows with its own id.
    All candidates are considered; with fewer than ``k``, all are listed.

    Rows without an id and vectors that are NULL or hold a NULL or non-finite
    component take no part.  Of vectors of different sizes, the shorter is filled up with zeros.
    A row of ``vectors`` that occurs twice is two candidates; repeated queries count once, and if a query id has several
    vectors, the best products of any of them are listed.  Other columns are ignored, and
    an empty table on either side gives an empty result.
    """
    def whole(df: DataFrame) -> DataFrame:
        picked = df.select(F.col(id_col).cast("long").alias("vec_id"), whole_vector(F.col(vector_col), settings.scale).alias("vector"))
        return picked.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    candidates = whole(vectors).withColumn("length", F.sqrt(square))
    asked = stored(whole(queries).distinct(), "queries")
    values, width = asked.agg(F.sum(F.size("vector")), F.max(F.size("vector"))).first()
    width = width or 0
    blocks = max(1, -(-(values or 0) // settings.block_values))
    waves = _by_length(candidates, settings.waves)
    sample = waves[-1].orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample_rows).select("vector").toArrow()
    sampled = _matrix(sample["vector"].combine_chunks(), width).astype(float)
    turn = np.linalg.svd(sampled.T @ sampled)[0] if len(sampled) and width else np.eye(width)

    found = None
    for block in range(blocks):
        # The hash spreads the queries evenly, so a block holds about block_values components.
        rows = asked.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toArrow()
        ids, held = np.asarray(rows["vec_id"]), _matrix(rows["vector"].combine_chunks(), width)
        least = np.full(len(ids), np.iinfo(np.int64).min)
        seen = None
        for number, wave in enumerate(waves):
            hits = stored(_search(wave, ids, held, turn, least, settings.k), "products")
            seen = hits if seen is None else seen.unionByName(hits)
            if number < len(waves) - 1:
                order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
                bounds = seen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == settings.k).toArrow()
                least = least.copy()
                least[np.asarray(bounds["query"])] = np.asarray(bounds["score"])
        # One row for each query of the block.
        names = F.broadcast(vectors.sparkSession.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids})))
        seen = seen.join(names, "query").select("query_id", "vec_id", "score")
        found = seen if found is None else found.unionByName(seen)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.k)
    return ranked.select("query_id", "rank", "vec_id", "score")
