"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in nearly the same order by distance. Each vector is added to
the posting lists (inverted files) of its nearest pivots. A query probes the lists of its own
nearest pivots, ranks the candidates by the Spearman footrule distance between the permutations,
and reranks the top candidates by exact distance.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyline.llm.columns import deterministic_uniform
from tallyline.llm.memory import shuffles_freed
from tallyline.llm.tasks.permutations import (
    as_matrix,
    results_to_table,
    exact_knn,
    nearest_pivots,
    search_postings,
)
from tallyline.storage import materialize

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_PIVOTS, _PIVOTS_PER_ROOT_OF_ROWS = 512, 8
# Safety margin for queries outside the tuning sample and neighbours the footrule ranks too low.
_PROBE_MARGIN = 1.25
# Posting lists are searched in batches, each shuffling about this many copies of the index.
_REPLICAS_PER_BATCH = 2


@dataclass(frozen=True)
class PermutationIndex:
    """An index of `pivots` and materialized `entries` (`vec_id`, `vector`, `permutation`).

    Inputs must have `vec_id` and `embedding` columns; others are ignored. A row is skipped if its
    id is null, or if its vector is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows count once. All vectors in an index must have the same dimension; see
    `nearest_neighbours` for mixed dimensions.
    """

    pivots: np.ndarray
    permutation_length: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        permutation_length: int = 64,
        max_pivots: int = 16_384,
        seed: int = 0,
    ) -> "PermutationIndex":
        """Index every row by its `permutation_length` nearest pivots.

        Pivots are sampled from the vectors. Their count scales with the square root of the row
        count, up to `max_pivots`, so each posting list holds a smaller fraction as the index grows.
        """
        if max_pivots > 2**15:
            raise ValueError("pivots are numbered in 15 bits")
        valid_df = _filter_valid_vectors(embeddings)
        dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        (dim, num_rows), *other_dims = dim_counts.take(2) or [(0, 0)]
        if other_dims:
            raise ValueError("the vectors of one index must be equally long")
        num_pivots = min(
            max(_MIN_PIVOTS, _PIVOTS_PER_ROOT_OF_ROWS * math.isqrt(num_rows)),
            max_pivots,
        )
        rand = deterministic_uniform(seed, "vec_id")
        sample = _sample_vectors(valid_df, num_rows, num_pivots, rand)
        pivots = (
            np.unique(as_matrix(sample["vector"]), axis=0)
            if num_rows
            else np.empty((0, 0))
        )
        effective_length = min(permutation_length, len(pivots))
        return cls(
            pivots,
            effective_length,
            _add_permutations(valid_df, pivots, effective_length),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        lists_per_vector: int = 6,
        num_probes: int = 160,
        rerank_fraction: float = 0.25,
        min_rerank: int = 32,
        tile_rows: int = 2048,
        min_recall: float = 0.95,
        sample_size: int = 200,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        `score` is the exact Euclidean distance in double precision, with ties broken by smaller
        id. A query never matches its own id. It reranks the top `rerank_fraction` of each posting
        list (at least `min_rerank` candidates), including ties. A list with more than `tile_rows`
        postings or queries is split across tasks rather than truncated. Lists are searched in
        materialized batches, so disk usage does not grow with `lists_per_vector`.

        The number of probes needed depends on the size and structure of the index. To tune it, up
        to `sample_size` queries are also answered by brute force, and `num_probes`, then
        `rerank_fraction`, is increased until their recall reaches `min_recall`. Set `min_recall`
        to 0 to disable tuning.
        """
        if min(lists_per_vector, num_probes, rerank_fraction) <= 0:
            raise ValueError(
                "the numbers of files and the share to rerank must be above 0"
            )
        search = partial(self._search, k, lists_per_vector, min_rerank, tile_rows)
        query_vectors = _filter_valid_vectors(queries)
        if (
            min_recall <= 0
            or not (query_sample := self._trial_queries(queries, sample_size)).num_rows
        ):
            return search(query_vectors, num_probes, rerank_fraction)
        ground_truth = materialize(self._true_neighbours(query_sample, k))
        required_probes = self._files_needed(
            query_sample, ground_truth, lists_per_vector, min_recall
        )
        num_probes = max(num_probes, math.ceil(_PROBE_MARGIN * required_probes))
        while True:
            # Measure recall on the full search; a separate tuning run would reshuffle the index.
            results = materialize(search(query_vectors, num_probes, rerank_fraction))
            if _compute_recall(ground_truth, results) >= min_recall:
                return results
            if num_probes < len(self.pivots):
                num_probes *= 2
            elif rerank_fraction < 1:
                rerank_fraction *= 2
            else:
                return results

    def inverted_files(self, lists_per_vector: int) -> DataFrame:
        """Explode each entry into one posting per `pivot` among its `lists_per_vector` nearest."""
        pivot_ids = F.slice("permutation", 1, lists_per_vector)
        return self.entries.withColumn("pivot", F.explode(pivot_ids))

    def recall(
        self,
        results: DataFrame,
        queries: DataFrame,
        k: int = 10,
        sample_size: int = 200,
    ) -> float:
        """Estimate recall@k of `results` by brute-force search on up to `sample_size` queries."""
        query_sample = self._trial_queries(queries, sample_size)
        return (
            _compute_recall(self._true_neighbours(query_sample, k), results)
            if query_sample.num_rows
            else 1.0
        )

    def _search(
        self,
        k: int,
        lists_per_vector: int,
        min_rerank: int,
        tile_rows: int,
        query_vectors: DataFrame,
        num_probes: int,
        rerank_fraction: float,
    ) -> DataFrame:
        postings = self.inverted_files(lists_per_vector)
        depth = min(max(num_probes, self.permutation_length), len(self.pivots))
        probes = _add_permutations(query_vectors, self.pivots, depth).selectExpr(
            "* EXCEPT (permutation)",
            f"slice(permutation, 1, {self.permutation_length}) AS permutation",
            f"explode(slice(permutation, 1, {num_probes})) AS pivot",
        )
        list_sizes = materialize(
            postings.groupBy("pivot")
            .agg(F.count("*").alias("file_rows"))
            .join(
                probes.groupBy("pivot").agg(F.count("*").alias("query_rows")), "pivot"
            )
        )
        num_pivots = len(self.pivots)
        lists_probed = min(num_probes, num_pivots)
        avg_list_size = list_sizes.selectExpr(
            "sum(file_rows * query_rows) / sum(query_rows)"
        ).first()[0]
        postings_scanned = lists_probed * (avg_list_size or 0)
        logger.info(
            "a query reads %d of %d files, with %d postings",
            lists_probed,
            num_pivots,
            postings_scanned,
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return search_postings(tile, num_pivots, k, rerank_fraction, min_rerank)

        num_batches = math.ceil(lists_per_vector / _REPLICAS_PER_BATCH)
        results = []
        with shuffles_freed(query_vectors.sparkSession):
            for batch_id in range(num_batches):
                batch_list_sizes = list_sizes.filter(
                    F.col("pivot") % num_batches == batch_id
                )
                tiles = _group_into_tiles(postings, probes, batch_list_sizes, tile_rows)
                results.append(
                    materialize(
                        _top_k_per_query(
                            tiles.applyInArrow(search_tile, _RESULT_SCHEMA), k
                        )
                    )
                )
        return _top_k_per_query(reduce(DataFrame.union, results), k)

    def _trial_queries(self, queries: DataFrame, sample_size: int) -> pa.Table:
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.pivots.shape[1]
        )
        # Sample independently of the pivots: queries that are also pivots would inflate recall.
        return _sample_vectors(
            valid_df,
            valid_df.count(),
            sample_size,
            deterministic_uniform(0, F.lit("trial"), "vec_id"),
        )

    def _files_needed(
        self,
        query_sample: pa.Table,
        ground_truth: DataFrame,
        lists_per_vector: int,
        min_recall: float,
    ) -> int:
        """Return the number of probes that covers a `min_recall` fraction of `ground_truth`."""
        num_pivots = len(self.pivots)
        permutations = nearest_pivots(query_sample["vector"], self.pivots, num_pivots)
        pivot_ranks = dict(
            zip(
                query_sample["vec_id"].to_pylist(),
                np.argsort(as_matrix(permutations, np.int16)),
            )
        )
        pairs = self.entries.join(F.broadcast(ground_truth), "vec_id")
        neighbour_pivots = pairs.select(
            "query_id", F.slice("permutation", 1, lists_per_vector)
        ).collect()
        depths = [
            1 + pivot_ranks[query_id][pivot_ids].min()
            for query_id, pivot_ids in neighbour_pivots
        ]
        return int(np.quantile(depths or [0], min_recall, method="higher"))

    def _true_neighbours(self, query_sample: pa.Table, k: int) -> DataFrame:
        queries = list(
            zip(query_sample["vec_id"].to_numpy(), as_matrix(query_sample["vector"]))
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, vectors = batch["vec_id"].to_numpy(), as_matrix(batch["vector"])
                neighbours = [exact_knn(*query, ids, vectors, k) for query in queries]
                yield from results_to_table(neighbours).to_batches()

        return _top_k_per_query(
            self.entries.drop("permutation").mapInArrow(scan_partition, _RESULT_SCHEMA),
            k,
        )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run `PermutationIndex.search` with a separate index for each vector dimension.

    The result is empty if there are no queries or no other vectors to match.
    """
    dims = _filter_valid_vectors(queries).select(
        F.size("vector")
    ).distinct().collect() or [(0,)]
    embeddings_by_dim = (
        embeddings.filter(F.size("embedding") == dim) for (dim,) in dims
    )
    indexes = map(PermutationIndex.build, embeddings_by_dim)
    return reduce(DataFrame.union, (index.search(queries, k) for index in indexes))


def _group_into_tiles(
    postings: DataFrame, probes: DataFrame, list_sizes: DataFrame, tile_rows: int
) -> GroupedData:
    """Group rows into one tile per (posting slice, query slice) for each pivot in `list_sizes`."""
    slice_exprs = (
        f"ceil({side}_rows / {tile_rows}) AS {side}_slices"
        for side in ("file", "query")
    )
    # One row per pivot, so `max_pivots` bounds the broadcast size.
    slice_counts = F.broadcast(list_sizes.selectExpr("pivot", *slice_exprs))
    salted_dfs = (
        df.join(slice_counts, "pivot").selectExpr(
            "* EXCEPT (file_slices, query_slices)",
            f"{side == 'query'} AS is_query",
            f"pmod(xxhash64(vec_id), {side}_slices) AS {side}_slice",
            f"explode(sequence(0, {other_side}_slices - 1)) AS {other_side}_slice",
        )
        for df, side, other_side in (
            (postings, "file", "query"),
            (probes, "query", "file"),
        )
    )
    return DataFrame.unionByName(*salted_dfs).groupBy(
        "pivot", "file_slice", "query_slice"
    )


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float:
    hits = results.selectExpr("query_id", "vec_id", "1 AS hit")
    joined_df = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    is_finite = "forall(vector, value -> abs(value) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, value -> value <> 0)"
    )


def _sample_vectors(
    vectors: DataFrame, num_rows: int, sample_size: int, rand: Column
) -> pa.Table:
    """Collect the `sample_size` vectors with the lowest `rand` values.

    The pre-filter only reduces the candidates per task; it does not change the result.
    """

    def collect_sample(candidates: DataFrame) -> pa.Table:
        return candidates.orderBy(rand, "vector").limit(sample_size).toArrow()

    sample = collect_sample(vectors.filter(rand * num_rows < 2 * sample_size + 50))
    return (
        sample
        if sample.num_rows == min(sample_size, num_rows)
        else collect_sample(vectors)
    )


def _add_permutations(vectors: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    @F.arrow_udf("array<smallint>")
    def compute_permutations(batch: pa.Array) -> pa.Array:
        return nearest_pivots(batch, pivots, length)

    same_dim_df = vectors.filter(F.size("vector") == pivots.shape[1]).distinct()
    with shuffles_freed(vectors.sparkSession):
        return materialize(
            same_dim_df.withColumn("permutation", compute_permutations("vector"))
        )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest candidates per query.

    A vector found in several posting lists gets the same dense rank and is deduplicated.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k).distinct()
