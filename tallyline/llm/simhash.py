"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

If two fingerprints differ in at most `r` bits and are split into more than `r` blocks, at most `r`
blocks differ (Manku, Jain and Das Sarma, 2007). Comparing only fingerprints that share a bucket
for some combination of blocks therefore misses no matches.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import text_or_empty
from tallyline.llm.tasks.bit_slices import spanning_links
from tallyline.llm.tasks.shingles import simhash
from tallyline.operators.components import connected_components
from tallyline.operators.groups import SkewAwareGroups, broadcast_if_small, join_lookup
from tallyline.storage import materialize

# Shuffling and sorting a fingerprint costs about as much as this many bit-sliced comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 500


@dataclass(frozen=True)
class SimHash:
    """Links documents whose shingle fingerprints are within Hamming distance `max_distance`.

    A bucket with more than `tile_rows` fingerprints is split across several tasks. Texts are
    never truncated, and empty input produces empty output.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 4096

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 63"
            )

    def fingerprint(self, text_col: str = "text") -> Column:
        """Compute the fingerprint of the full text as a long.

        Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words is a
        single shingle. Null and blank texts get 0, which is matched like any other fingerprint.
        """
        shingle_words = self.shingle_words

        @F.arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [simhash(data.as_py(), shingle_words) for data in texts], pa.int64()
            )

        return compute_fingerprints(text_or_empty(text_col).cast("binary"))

    def groups(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id`.

        `component_id` is the smallest id in the row's connected component. Duplicate rows are
        preserved, and other columns are ignored. Rows with a null id are included, but
        `component_id` is null only if the component has no other id.
        """
        return self._with_first_keys(docs, text_col).selectExpr(
            "row_key.doc_id", "fingerprint", "first_key.doc_id AS component_id"
        )

    def deduplicate(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Keep the full row with the smallest `doc_id` (nulls last) in each near-duplicate group.

        Ties are broken by a hash of the text, and exact duplicates collapse to one row.
        """
        key_counts = (
            self._with_first_keys(docs, text_col)
            .groupBy("row_key", "first_key")
            .count()
        )
        duplicates = materialize(key_counts.filter("row_key <> first_key OR count > 1"))
        rows = docs.select(
            _row_key(text_col).alias("row_key"), F.struct("*").alias("row")
        )
        # Join only the duplicates' keys, so the texts are not shuffled if those can be broadcast.
        unique = rows.join(
            broadcast_if_small(duplicates.select("row_key")), "row_key", "left_anti"
        )
        tied_keys = duplicates.filter("row_key = first_key").select("row_key")
        deduped = rows.join(broadcast_if_small(tied_keys), "row_key").dropDuplicates(
            ["row_key"]
        )
        return unique.union(deduped).select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`node`, `other`) connecting distinct fingerprints within `max_distance`.

        Not every matching pair is returned: each task emits only enough to preserve connectivity.
        """
        distinct = materialize(fingerprints.select("fingerprint").distinct())
        masks = bucket_masks(distinct.count(), self.max_distance)
        bucket_keys = ", ".join(
            f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
        )
        bucketed = distinct.selectExpr(
            "fingerprint", f"explode(array({bucket_keys})) AS bucket"
        )
        sizes = bucketed.groupBy("bucket").agg(
            F.ceil(F.count("*") / self.tile_rows).alias("slices")
        )
        skewed_buckets = materialize(sizes.filter("slices > 1"))
        # Split skewed buckets into slices, and compare each pair of slices in its own tile.
        sliced = join_lookup(
            bucketed, skewed_buckets, "bucket", ["fingerprint"]
        ).selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), coalesce(slices, 1)) AS own",
            "explode(sequence(0, coalesce(slices, 1) - 1)) AS facing",
        )
        tiles = sliced.selectExpr(
            "xxhash64(bucket, least(own, facing), greatest(own, facing)) AS tile",
            "tinyint(sign(own - facing)) AS side",
            "fingerprint",
        )
        find_edges = partial(spanning_links, radius=self.max_distance)
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
        return sorted_tiles.mapInArrow(find_edges, "node long, other long")

    def _with_first_keys(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Return each row's `row_key`, `fingerprint` and `first_key` (its group's smallest key)."""
        keyed = docs.select(_row_key(text_col), self.fingerprint(text_col))
        hashed = materialize(keyed.toDF("row_key", "fingerprint"))
        components = connected_components(self.links(hashed)).withColumnRenamed(
            "node", "fingerprint"
        )
        joined = SkewAwareGroups(hashed, ["fingerprint"], ["row_key"]).join(
            hashed, components
        )
        members = materialize(
            joined.withColumn("leader", F.coalesce("leader", "fingerprint"))
        )
        first_keys = materialize(
            members.groupBy("leader").agg(F.min("row_key").alias("first_key"))
        )
        return join_lookup(members, first_keys, "leader", ["row_key"])


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match on at least one.

    More blocks give more masks but smaller buckets; the block count minimises the estimated cost.
    """

    def estimate_cost(n: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (64 * (n - max_distance) / n)
        return math.comb(n, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + bucket_rows / 2
        )

    num_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = map(sum, combinations(blocks, num_blocks - max_distance))
    return [mask - 2**64 * (mask >> 63) for mask in masks]


def _row_key(text_col: str) -> Column:
    """Build a sort key that orders rows by id, nulls last, with a text hash as the tiebreaker."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(text_col).alias("hash")
    )
