"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in menus and ads, so the content words that follow
them represent a page's main content rather than its boilerplate.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import bind, text_or_empty
from tallyline.llm.id_order import partition_by_id_range, next_doc_value
from tallyline.llm.memory import shuffles_freed
from tallyline.operators.components import connected_components
from tallyline.operators.groups import SkewAwareGroups, group_aggregate
from tallyline.operators.sieve import join_with_bloom_filter, split_by_bloom_filter
from tallyline.storage import materialize, temporary_table

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from had has have in is it of on that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au dans de du en est et la le les pour que qui sont sur un une
    con del el es las los no para por se una y
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Floating-point tolerance for threshold checks, always applied in favour of keeping a candidate.
_EPSILON = 1e-9
_BUCKET_KEYS = ["signature", "band"]


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate detection using spot signatures.

    A signature is an anchor word followed by `chain_length` content words, `spot_distance` apart.
    To cover lists and other languages, some content words also start a chain: the first word,
    one in `extra_starts` sampled by word hash, and any word with no anchor in the preceding
    `anchor_reach` words. An edit therefore only affects nearby signatures.

    Pairs that cannot reach a Jaccard similarity of `threshold` are pruned. Texts are never
    truncated, and empty input produces empty output.
    """

    threshold: float = 0.8
    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    extra_starts: int = 3
    anchor_reach: int = 6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def signatures(self, text_col: str = "text") -> Column:
        """Return a text's sorted, distinct signature hashes, ignoring case and punctuation.

        The array is empty if the text is null or contains no letters or digits.
        """

        def is_anchor(word: Column) -> Column:
            return word.isin(*self.anchors)

        def build_signatures(words: Column) -> Column:
            anchor_positions = F.transform(
                words, lambda word, pos: F.when(is_anchor(word), pos)
            )
            parts = F.struct(
                F.array_compact(anchor_positions).alias("spots"),
                F.filter(words, lambda word: ~is_anchor(word)).alias("content"),
            )
            return bind(
                parts,
                lambda bound: self._chains(words, bound["spots"], bound["content"]),
            )

        words = F.regexp_extract_all(
            F.lower(text_or_empty(text_col)), F.lit(_WORD_PATTERN), 0
        )
        return F.sort_array(F.array_distinct(bind(words, build_signatures)))

    def fingerprints(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `signatures` and `fingerprint` columns, overwriting them if they already exist."""
        signatures_df = docs_df.withColumn("signatures", self.signatures(text_col))
        return signatures_df.withColumn("fingerprint", digest(F.col("signatures")))

    def length_partition(self, signatures: Column) -> Column:
        """Return the set's size band. Similar sets fall in the same or adjacent bands."""
        band_width = -math.log(self.threshold) + _EPSILON
        return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / band_width)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the Jaccard similarity of two signature sets, or 0 if pruned by size.

        The intersection is only computed if the size bands differ by at most one and the size
        ratio, an upper bound on the similarity, meets the threshold. Two empty sets score 1.
        """
        sizes = F.size(left), F.size(right)
        is_adjacent = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        jaccard = bind(
            F.size(F.array_intersect(left, right)),
            lambda overlap: F.coalesce(
                F.try_divide(overlap, sum(sizes) - overlap), F.lit(1.0)
            ),
        )
        return F.when(is_adjacent & self._lengths_allow(*sizes), jaccard).otherwise(0.0)

    def beside_next(self, docs_df: DataFrame) -> DataFrame:
        """Fingerprint each document and add `next_text` and its similarity score, `near_next`.

        See `next_doc_value` for the ordering. Null texts are treated as empty, and input columns
        other than `doc_id` and `text` are dropped.
        """
        fingerprints_df = self.fingerprints(partition_by_id_range(docs_df))
        paired_df = fingerprints_df.withColumns(
            {"next_text": next_doc_value("text"), "next": next_doc_value("signatures")}
        )
        similarity = self.likeness(F.col("signatures"), F.col("next")).alias(
            "near_next"
        )
        result_df = paired_df.filter("NOT is_lent")
        return result_df.select(
            "doc_id", "text", "signatures", "fingerprint", "next_text", similarity
        )

    def groups(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` per row.

        Documents are connected if their similarity meets the threshold, and `component_id` is the
        smallest non-null `doc_id` in the connected component. Texts with no words form a single
        component. Duplicate rows are preserved, and other columns are ignored.
        """
        signatures_df = self.fingerprints(docs_df, text_col).select(
            "doc_id", "fingerprint", "signatures"
        )
        nodes_df = signatures_df.withColumn("node", F.monotonically_increasing_id())
        with shuffles_freed(docs_df.sparkSession):
            with temporary_table(nodes_df) as staged_df:
                fingerprints_df = materialize(staged_df.select("doc_id", "fingerprint"))
                canonical_df = staged_df.groupBy("fingerprint").agg(
                    F.min("node").alias("node")
                )
                duplicates_df = materialize(
                    staged_df.select("node").join(canonical_df, "node", "left_anti")
                )
                sets_df = materialize(
                    join_with_bloom_filter(
                        staged_df.drop("doc_id"), duplicates_df, "node", "left_anti"
                    )
                )
            edges_df = self._links(sets_df)
        components_df = sets_df.join(connected_components(edges_df), "node", "left")
        roots_df = components_df.selectExpr(
            "fingerprint", "coalesce(leader, node) AS leader"
        )
        members_df = materialize(
            _salted_join(fingerprints_df, roots_df, ["fingerprint"], "doc_id")
        )
        component_ids_df = members_df.groupBy("leader").agg(
            F.min("doc_id").alias("component_id")
        )
        result_df = _salted_join(members_df, component_ids_df, ["leader"], "doc_id")
        return result_df.select("doc_id", "fingerprint", "component_id")

    def _links(self, sets_df: DataFrame) -> DataFrame:
        """Return enough (`node`, `other`) edges to connect all similar signature sets.

        Candidates are bucketed by size band and by their rarest signatures, at least one of which
        similar sets must share (prefix filtering). The first pass compares each set only with the
        lowest node in its bucket, which connects large near-duplicate clusters in linear time.
        The second pass compares only sets that are still in different components.
        """
        postings_df = materialize(self._rarest_signatures(sets_df))
        other_posting = F.expr(
            "struct(node AS other, size AS other_size, rest AS other_rest)"
        )
        bucket_min_df = postings_df.groupBy(_BUCKET_KEYS).agg(
            F.min(other_posting).alias("met")
        )
        star_edges_df = self._similar(
            _salted_join(postings_df, bucket_min_df, _BUCKET_KEYS, "node"), sets_df
        )
        components_df = postings_df.join(
            connected_components(star_edges_df), "node", "left"
        )
        members_df = materialize(
            components_df.withColumn("leader", F.coalesce("leader", "node"))
        )
        bucket_roots_df = members_df.select(
            *_BUCKET_KEYS, F.col("leader").alias("facing")
        ).distinct()
        probes_df = materialize(
            _salted_join(members_df, bucket_roots_df, _BUCKET_KEYS, "node").filter(
                "leader < facing"
            )
        )
        targets_df = members_df.select(
            *_BUCKET_KEYS, F.col("leader").alias("facing"), other_posting.alias("met")
        )
        return star_edges_df.union(
            self._similar(
                _salted_join(targets_df, probes_df, [*_BUCKET_KEYS, "facing"], "met"),
                sets_df,
            )
        )

    def _similar(self, posting_pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return the candidate pairs (`node`, `met.other`) that meet the similarity threshold.

        The overlap of two sets is bounded by the smaller `rest` at their rarest shared signature
        (positional filtering; Xiao et al., 2008). Full signature sets are only joined to pairs
        that pass this filter.
        """
        min_overlap_ratio = self.threshold / (1 + self.threshold) - _EPSILON
        positional_filter = f"least(rest, met.other_rest) >= {min_overlap_ratio}D * (size + met.other_size)"
        candidates_df = posting_pairs_df.filter(
            f"node <> met.other AND {positional_filter}"
        )
        distinct_df = materialize(candidates_df.select("node", "met.other").distinct())
        pairs_df = distinct_df
        pair_count = distinct_df.count()
        for join_key, salt_col in (("node", "other"), ("other", "node")):
            lookup_df = sets_df.selectExpr(
                f"node AS {join_key}", f"signatures AS of_{join_key}"
            )
            filtered_df, _ = split_by_bloom_filter(
                lookup_df, distinct_df.select(join_key), pair_count
            )
            pairs_df = SkewAwareGroups(distinct_df, [join_key], [salt_col]).join(
                pairs_df, filtered_df, "inner"
            )
        is_similar = (
            self.likeness(F.col("of_node"), F.col("of_other")) >= self.threshold
        )
        return materialize(pairs_df.filter(is_similar).select("node", "other"))

    def _chains(
        self, words: Column, anchor_positions: Column, content_words: Column
    ) -> Column:
        """Hash the anchored and unanchored chains. `anchor_positions` indexes into `words`."""

        def get_chain(start: Column) -> list[Column]:
            steps = range(1, self.chain_length + 1)
            return [
                F.get(content_words, start + (step * self.spot_distance - 1))
                for step in steps
            ]

        # Anchor i is preceded by i anchors, so the other pos - i preceding words are content words.
        anchored = F.transform(
            anchor_positions, lambda pos, i: F.xxhash64(words[pos], *get_chain(pos - i))
        )
        starts = self._unanchored_starts(anchor_positions, content_words)
        unanchored = F.transform(
            starts, lambda pos: F.xxhash64(content_words[pos], *get_chain(pos + 1))
        )
        return F.concat(anchored, unanchored)

    def _unanchored_starts(
        self, anchor_positions: Column, content_words: Column
    ) -> Column:
        """Return the indices in `content_words` that start a chain without an anchor."""

        def position_if_sampled(word: Column, pos: Column) -> Column:
            return F.when((pos == 0) | (F.crc32(word) % self.extra_starts == 0), pos)

        def positions_until_anchor(start: Column, anchor_idx: Column) -> Column:
            end = F.coalesce(
                F.get(anchor_positions, anchor_idx) - anchor_idx, F.size(content_words)
            )
            return F.when(start < end, F.sequence(start, end - 1))

        sampled = F.array_compact(F.transform(content_words, position_if_sampled))
        reach = self.anchor_reach
        uncovered = F.transform(
            anchor_positions,
            lambda pos, i: positions_until_anchor(pos - i + reach, i + 1),
        )
        leading = positions_until_anchor(F.lit(0), F.lit(0))
        return F.array_union(
            sampled, F.flatten(F.array_compact(F.array_append(uncovered, leading)))
        )

    def _lengths_allow(self, left_size: Column, right_size: Column) -> Column:
        return F.least(left_size, right_size) >= (
            self.threshold - _EPSILON
        ) * F.greatest(left_size, right_size)

    def _rarest_signatures(self, sets_df: DataFrame) -> DataFrame:
        """Build prefix-filter postings for each set, in both its size band and the next.

        The prefix holds the set's rarest signatures, one more than a similar set can be missing.
        `rest` is a signature's rank within its set by descending frequency. Ranking in this
        direction means the many signatures unique to one set can be dropped beforehand.
        """
        exploded_df = sets_df.selectExpr("node", "explode(signatures) AS signature")
        signature_groups = SkewAwareGroups(exploded_df, ["signature"], ["node"])
        shared_df = signature_groups.with_columns(
            exploded_df, count=group_aggregate("sum", "1L")
        ).filter("count > 1")
        rank_expr = "row_number() OVER (PARTITION BY node ORDER BY count DESC, signature) AS rest"
        band = self.length_partition(F.col("signatures")).alias("band")
        sizes_df = sets_df.select("node", F.size("signatures").alias("size"), band)
        ranked_df = shared_df.selectExpr("*", rank_expr)
        in_prefix = F.col("rest") >= (self.threshold - _EPSILON) * F.col("size")
        bands_expr = "explode(array(band, band + 1)) AS band"
        prefix_df = ranked_df.join(sizes_df, "node").filter(in_prefix)
        return prefix_df.selectExpr("signature", bands_expr, "node", "size", "rest")


def _salted_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], salt_col: str
) -> DataFrame:
    """Inner join with salting, distributing hot keys in `left_df` across tasks."""
    return SkewAwareGroups(left_df, join_keys, [salt_col]).join(
        left_df, right_df, "inner"
    )


def digest(signatures: Column) -> Column:
    """Return the SHA-256 digest of a sorted signature set. Equal sets have equal digests."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)
