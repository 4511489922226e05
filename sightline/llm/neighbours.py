"""Exact top-k search by inner product, with distances to pivots ruling out most cells.

Vectors are quantised to whole numbers, so scores are exact. Each vector belongs to
the cell of its nearest pivot, and a table keeps, per cell and pivot, the range of
distances. By the triangle inequality the table bounds how near a query can be to any
vector of a cell, and so how high its score can be. A query first visits its most
promising cell. Its k-th score there rules out every cell whose bound is lower, and
only the others are visited; so the result is exact. Large cells are split into
blocks and queries into batches, so a crowded cell is many small tasks.

Vectors that are null, or hold null or non-finite components, take no part, nor do
null ids and vectors of another length than the pivots. Rows that repeat an id count
once, with the smallest vector. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.tables import read, staged

PIVOTS = 64
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
_SCORED = "query_id long, vec_id long, score long"


def usable_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """``n`` vectors spread by hash, all of the length most of them have."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).collect()
    lengths = [len(r["vector"]) for r in rows]
    common = max(set(lengths), key=lambda x: (lengths.count(x), x), default=0)
    return np.unique(np.array([r["vector"] for r in rows if len(r["vector"]) == common], dtype=float), axis=0)


def with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``cell`` (nearest pivot) and ``distances`` to all pivots."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = _distances(_matrix(batch["vector"]), pivots)
                yield batch.assign(cell=far.argmin(1), distances=list(far))

    same = vectors.where(F.size("vector") == pivots.shape[1])
    return same.mapInPandas(assign, "vec_id long, vector array<double>, cell int, distances array<double>")


def cell_ranges(cells: DataFrame, n: int) -> tuple[np.ndarray, ...]:
    """Rows, largest squared length, and lowest and highest distance to each pivot, per cell."""
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    found = cells.groupBy("cell").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(length).alias("length"),
        F.array(*(F.min(F.get("distances", F.lit(i))) for i in range(n))).alias("low"),
        F.array(*(F.max(F.get("distances", F.lit(i))) for i in range(n))).alias("high"),
    )
    rows, length2 = np.zeros(n, dtype=np.int64), np.zeros(n)
    low, high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
    for r in found.collect():  # one row per pivot
        rows[r["cell"]], length2[r["cell"]], low[r["cell"]], high[r["cell"]] = r["rows"], r["length"], r["low"], r["high"]
    return rows, length2, low, high


def score_bounds(vectors: np.ndarray, distances: np.ndarray, ranges: tuple[np.ndarray, ...]) -> np.ndarray:
    """Per query and cell, a score that no vector of the cell exceeds; -inf for empty cells."""
    rows, length2, low, high = ranges
    own = (vectors**2).sum(1)
    bounds = np.full((len(vectors), len(rows)), -np.inf)
    for cell in np.flatnonzero(rows):
        gap = np.maximum(low[cell] - distances, distances - high[cell]).max(1).clip(0)
        # the small excess covers rounding of the distances
        near = (own + length2[cell] - (gap - 1e-6).clip(0) ** 2) / 2
        bounds[:, cell] = np.minimum(near, np.sqrt(own * length2[cell])) + 1e-3
    return bounds


def _visit(queries: DataFrame, cells: DataFrame, ranges: tuple[np.ndarray, ...], k: int, first: bool, batches: int) -> DataFrame:
    """Scores of each query's k best vectors in every block of the cells it visits.

    The first visit goes to the cell with the highest bound; later ones to all cells
    whose bound reaches the query's ``floor``.
    """
    rows = ranges[0]
    block = min(BLOCK_ROWS, max(1, int(rows.sum()) // (2 * len(rows)) + 1))
    blocks = np.maximum(1, -(-rows // block))

    def plan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if not len(part):
                continue
            vectors = _matrix(part["vector"])
            bounds = score_bounds(vectors, np.stack(part["distances"].to_numpy()), ranges)
            if first:
                query, cell = np.arange(len(part)), bounds.argmax(1)
            else:
                query, cell = np.nonzero(bounds >= part["floor"].to_numpy()[:, None])
                query, cell = query[rows[cell] > 0], cell[rows[cell] > 0]
            copies = blocks[cell]
            sub = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            query, cell = np.repeat(query, copies), np.repeat(cell, copies)
            for at in range(0, len(query), 10_000):
                q = query[at : at + 10_000]
                yield pd.DataFrame(
                    {
                        "cell": cell[at : at + 10_000],
                        "block": sub[at : at + 10_000],
                        "batch": pd.util.hash_array(part["vec_id"].to_numpy()[q]) % batches,
                        "vec_id": part["vec_id"].to_numpy()[q],
                        "vector": list(vectors[q]),
                    }
                )

    def best(key: tuple, asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        there = there.sort_values("vec_id")
        ids, asked_ids = there["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        scores = np.rint(_matrix(asked["vector"]) @ _matrix(there["vector"]).T).astype(np.int64)
        # one number orders by score, then by smaller id
        order = scores * len(ids) - np.arange(len(ids))
        order[asked_ids[:, None] == ids[None]] = np.iinfo(np.int64).min
        top = np.argpartition(-order - 1, min(k, len(ids)) - 1, axis=1)[:, :k]
        line = np.arange(len(asked))[:, None]
        out = pd.DataFrame(
            {
                "query_id": np.repeat(asked_ids, top.shape[1]),
                "vec_id": ids[top].ravel(),
                "score": scores[line, top].ravel(),
            }
        )
        return out[out["query_id"] != out["vec_id"]]

    visits = queries.mapInPandas(plan, "cell int, block long, batch long, vec_id long, vector array<double>")
    sizes = F.array(*(F.lit(int(b)) for b in blocks))
    spread: Column = F.pmod(F.xxhash64("vec_id"), F.get(sizes, F.col("cell")))
    all_batches = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long")))
    held = cells.select("cell", spread.alias("block"), all_batches.alias("batch"), "vec_id", "vector")
    key = ["cell", "block", "batch"]
    return visits.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(best, _SCORED)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k highest scores of every query.

    ``vectors`` comes from :func:`usable_vectors`; each row but the query's own competes.
    """
    vectors = staged(vectors, "vectors")
    chosen = choose_pivots(vectors, pivots)
    if not len(chosen):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    cells = staged(with_cells(vectors, chosen), "vector-cells")
    ranges = cell_ranges(cells, len(chosen))
    queries = cells.where(is_query)
    batches = max(1, -(-queries.count() // QUERY_ROWS))
    first = _visit(queries, cells, ranges, k, True, batches)
    # the k-th score so far; a query with fewer scores has to visit every cell
    by_score = F.sort_array(F.collect_list("score"), asc=False)
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.get(by_score, F.lit(k - 1)).cast("double").alias("floor"))
    asked = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _visit(asked, cells, ranges, k, False, batches)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every embedding whose id is divisible by 20."""
    vectors = usable_vectors(read(spark, root, "embeddings", "vec_id", "embedding"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
