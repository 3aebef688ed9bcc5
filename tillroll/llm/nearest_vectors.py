"""Approximate nearest neighbours with balanced posting lists.

Centroids come from a bounded sample of the vectors.  Every vector joins the
posting list of its nearest centroid, and near a boundary also those of
centroids about as close.  Lists that grow beyond a fixed size are split by
hash, so no task holds more than one part, however many copies a vector has.

Centroids are searched through a graph of their neighbours.  A query visits
the lists whose centroid is not much farther than the nearest one: few where
vectors form clusters, many where distances are alike.  If the nearest
lists hold too few rows, the distance counts from the list that makes them
enough.  Within a list part the
cosine is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.workers import with_package
from tillroll.sources.storage import ensure_checkpoint_dir

SAMPLE_ROWS = 16_384
LIST_ROWS = 512
MOST_LISTS = 4096
PART_ROWS = 4096
LINKS = 24
BEAM = 32
REPLICAS = 2
REPLICA_RATIO = 1.02
PROBE_RATIO = 1.35


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as doubles) without null ids and vectors that are null, zero, or hold null or non-finite components."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CentroidGraph:
    """Centroids with links to their nearest peers, searched from a few entry points."""

    def __init__(self, centroids: np.ndarray, links: np.ndarray):
        self.centroids, self.links = centroids, links

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12) -> CentroidGraph:
        """Balanced k-means: a cluster's size counts against it when rows choose."""
        random = np.random.default_rng(7)
        sample = np.unique(sample, axis=0)
        lists = min(lists, len(sample))
        centroids = sample[random.choice(len(sample), lists, replace=False)]
        load = np.zeros(lists)
        for _ in range(rounds):
            own = (sample @ centroids.T - 0.05 * load).argmax(axis=1)
            size = np.bincount(own, minlength=lists)
            load = 0.5 * load + 0.5 * (size * lists / len(sample) - 1).clip(-1, 4)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            full = np.linalg.norm(sums, axis=1) > 1e-9
            centroids[full] = _unit(sums[full])
        links = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, : LINKS + 1]
        return cls(centroids, links)

    def search(self, rows: np.ndarray, ratio: float, most: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """For each unit row, the centroids within ``ratio`` times the distance of the nearest, nearest first.

        Follows links from a spread of entry points, expanding whatever lies
        within the ratio, until nothing new does.
        """
        entries = np.unique(np.linspace(0, len(self.centroids) - 1, BEAM).astype(int))
        for i, row in enumerate(rows):
            seen = np.full(len(self.centroids), np.inf)
            new = entries
            while len(new):
                seen[new] = np.sqrt(np.maximum(0, 2 - 2 * (self.centroids[new] @ row)))
                near = new[seen[new] <= max(seen.min() * ratio, np.partition(seen, min(4, len(seen) - 1))[min(4, len(seen) - 1)])]
                reached = np.zeros(len(seen), dtype=bool)
                reached[self.links[near].ravel()] = True
                new = np.flatnonzero(reached & np.isinf(seen))
            found = np.flatnonzero(seen <= seen.min() * ratio + 1e-12)
            yield i, found[np.argsort(seen[found], kind="stable")][:most]


    def search_enough(self, rows: np.ndarray, ratio: float, held: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray]]:
        """As ``search``, but the distance counts from the nearest centroid by which lists ``held`` ``wanted`` ids, or from the last."""
        for i, found in self.search(rows, ratio):
            if held[found[0]] < wanted:
                away = np.sqrt(np.maximum(0, 2 - 2 * (self.centroids @ rows[i])))
                order = np.argsort(away, kind="stable")
                last = min(int(np.searchsorted(np.cumsum(held[order]), wanted)), len(order) - 1)
                found = order[away[order] <= away[order[last]] * ratio + 1e-12]
            yield i, found


def build_graph(rows: DataFrame) -> CentroidGraph | None:
    """Centroids for rows of (id, vector), fitted on at most about ``SAMPLE_ROWS`` of them chosen by hash."""
    count = rows.count()
    if not count:
        return None
    share = min(1.0, SAMPLE_ROWS / count)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = rows.where(chosen).select("vector").limit(2 * SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = rows.select("vector").limit(1).toArrow()["vector"].combine_chunks()
    return CentroidGraph.fit(_unit(_matrix(sample)), int(np.clip(count // LIST_ROWS, 1, MOST_LISTS)))


def _with_lists(rows: DataFrame, graph: CentroidGraph, find: Callable[[CentroidGraph, np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """One row of (id, vector, list) for each posting list that ``find`` names for ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast((graph.centroids, graph.links))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidGraph(*shared.value)
        for batch in batches:
            if not len(batch):
                continue
            found = list(find(search, _unit(_matrix(batch["vector"]))))
            take = pa.array(np.repeat([i for i, _ in found], [len(lists) for _, lists in found]))
            lists = np.concatenate([lists for _, lists in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"].take(take), batch["vector"].take(take), pa.array(lists)], ["id", "vector", "list"])

    return with_package(rows).mapInArrow(assign, "id long, vector array<double>, list long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest vectors by cosine, best first.

    Both frames hold (id, vector) as ``usable`` returns them, all of one
    length.  A query never finds the rows of its own id.  Equal scores go to
    the smaller id; fewer than ``k`` candidates give fewer rows.
    """
    graph = build_graph(vectors)
    if graph is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ensure_checkpoint_dir(vectors.sparkSession)
    posted = _with_lists(vectors, graph, lambda search, rows: search.search(rows, REPLICA_RATIO, REPLICAS))
    places = posted.select("id", "list").checkpoint()
    # Each id counts in one list only, so lists together hold at least the sum of their counts.
    held = np.zeros(len(graph.centroids), dtype=np.int64)
    for row in places.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    sizes = places.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    parts = F.broadcast(sizes)  # a row per list, of which there are at most MOST_LISTS
    stored = posted.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    asked = _with_lists(queries, graph, lambda search, rows: search.search_enough(rows, PROBE_RATIO, held, k + 1)).join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def best(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(wanted):
            ids, matrix = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
            norms = np.sqrt((matrix * matrix).sum(axis=1))
            for query, vector in zip(wanted["id"].to_numpy(), wanted["vector"].to_numpy()):
                rough = matrix @ vector / norms
                rough[ids == query] = -np.inf
                last = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= last - 1e-9 * np.sqrt(vector @ vector)) & (rough > -np.inf))
                exact = (matrix[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                for i in np.lexsort((ids[near], -exact))[:k]:
                    found.append((query, ids[near[i]], exact[i]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = (
        stored.select("list", "part", "id", "vector")
        .groupBy("list", "part")
        .cogroup(asked.select("list", "part", "id", "vector").groupBy("list", "part"))
        .applyInPandas(best, "query_id long, vec_id long, score double")
    )
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("id") % 50 == 0))
