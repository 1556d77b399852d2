"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical shingle sets are collapsed to one representative.
2. Each band of a MinHash signature is hashed to an LSH bucket.
3. Each bucket yields a star graph of candidate edges, from its smallest doc_id (the centre) to the
   others. Each document's top candidates are verified against the full shingle sets, and the
   verified edges form connected components.
4. A star misses matches that do not involve its centre. So if a bucket still spans several
   components, each document outside the largest also becomes a centre. Its candidate edges go only
   to other components and must pass a parity bitmap filter. The most similar are verified first,
   and the rest are deferred and verified only if their endpoints are still disconnected.

In the end, all similar documents that share a bucket are in one component. A bucket with very many
centres is flagged as `crowded`. It is pruned first, and its centres are then compared with a subset
of its documents before the remaining centres are compared with all of them. This avoids an
all-pairs comparison within a huge group of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from studydock.llm.arrays import offsets
from studydock.llm.batches import row_batches
from studydock.llm.frames import broadcast_if_small
from studydock.llm.minhash import (
    band_buckets,
    fold_bitmap,
    build_parity_bitmap,
    parity_bitmap_width,
    build_shingle_sets,
)
from studydock.operators.frames import union
from studydock.operators.graph import EDGES_PER_CHUNK, connected_components
from studydock.sources.scratch import Scratch, materialize

# Number of centres each document is compared with in the first pass, ranked by shared buckets.
INITIAL_CENTRES = 2

# Buckets are partitioned into tiles of about this many centres and as many other documents. A
# bucket with more centres is flagged as `crowded`.
TILE_DOCUMENTS = 256

# Initial candidate edge limit per additional centre, and its growth factor in each further round.
FIRST_RAYS = 16
EDGE_LIMIT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two shingle sets match if their Jaccard similarity is at least `percent` percent. With the
    default bands, a pair at exactly 80 percent has a 1 in 200,000 chance of sharing no bucket.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 6

    def allows(self, intersection_size, total_size):
        """Check the Jaccard threshold, given two sets' intersection size and sum of sizes."""
        return (100 + self.percent) * intersection_size >= self.percent * total_size


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in the group) and `kept`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A null or blank text has no shingles
    and matches nothing. Rows with a null doc_id are dropped. Rows with the same doc_id are treated
    as one document, which can match on any of their texts and reports the largest shingle count.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _compute_duplicate_groups(documents, similarity).drop("n_rows")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group from `find_duplicate_groups`.

    All columns are preserved. Among rows with the same doc_id, one with the greatest text is kept.
    """
    groups = _compute_duplicate_groups(documents, similarity)

    def filter_documents(condition: str, how: str) -> DataFrame:
        doc_ids = broadcast_if_small(groups.where(condition).select("doc_id"))
        return documents.join(doc_ids, documents["doc_id"] == doc_ids["doc_id"], how)

    unique_rows = filter_documents("NOT kept OR n_rows > 1", "left_anti").where(
        "doc_id IS NOT NULL"
    )
    if groups.where("n_rows > 1").isEmpty():
        return unique_rows
    duplicate_id_groups = filter_documents("kept AND n_rows > 1", "left_semi").groupBy(
        "doc_id"
    )
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_rows.union(duplicate_id_groups.agg(max_text_row).select("row.*"))


def _compute_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.where("doc_id IS NOT NULL")
    with Scratch(documents.sparkSession) as scratch:
        signatures = scratch.materialize(
            texts.mapInArrow(
                partial(_compute_signature_batches, similarity=similarity),
                "doc_id long, n_shingles long, digest binary, buckets array<long>",
            )
        )
        exact_edges = scratch.materialize(
            _build_star_edges(signatures.where("n_shingles > 0"), "digest", scratch)
        )
        exact_duplicates = broadcast_if_small(
            exact_edges.select(F.col("b").alias("doc_id"), "digest")
        )
        representatives = signatures.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        bucket_members = representatives.select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        star_edges = scratch.materialize(
            _build_star_edges(bucket_members, "bucket", scratch)
        )
        labels = _BucketMatcher(texts, star_edges, similarity, scratch).components(
            exact_edges.select("a", "b")
        )

        doc_stats = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
        )
        groups = doc_stats.join(labels, "doc_id", "left").select(
            *doc_stats.columns, F.coalesce("component", "doc_id").alias("component_id")
        )
        return materialize(groups).withColumn(
            "kept", F.col("doc_id") == F.col("component_id")
        )


def _build_star_edges(members: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Return edges (key, a, b) from the smallest doc_id for each key to the other doc_ids.

    The centres are materialized before the join so that Spark can split skewed partitions.
    """
    id_ranges = members.groupBy(key).agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
    )
    centres = scratch.materialize(id_ranges.where("a < last").drop("last"))
    edges = members.select(key, F.col("doc_id").alias("b")).join(
        broadcast_if_small(centres), key
    )
    return edges.where("a < b")


class _BucketMatcher:
    """Finds matches among documents that share a bucket, materializing their shingle sets once."""

    def __init__(
        self,
        texts: DataFrame,
        star_edges: DataFrame,
        rule: SimilarityConfig,
        scratch: Scratch,
    ):
        self.stars = star_edges
        self.rule = rule
        self.scratch = scratch
        candidate_ids = scratch.materialize(
            star_edges.select(_explode_endpoints()).distinct()
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        ).distinct()
        self.sets = scratch.materialize(
            candidate_texts.mapInArrow(
                partial(_compute_shingle_batches, width=rule.shingle_words),
                "doc_id long, size long, shingles array<long>, parity binary",
            )
        )

    def components(self, exact_edges: DataFrame) -> DataFrame:
        """Return (doc_id, component) for all matched documents, given the exact-duplicate edges."""
        rank = F.row_number().over(
            Window.partitionBy("b").orderBy(F.desc("count"), "a")
        )
        ranked_edges = (
            self.stars.repartition("b")
            .groupBy("a", "b")
            .count()
            .withColumn("place", rank)
        )
        top_edges = self.scratch.materialize(
            ranked_edges.where(F.col("place") <= INITIAL_CENTRES)
        )
        labels = self._merged(exact_edges, self._confirmed(top_edges))

        members = self._in_split_buckets(
            self.stars.select("bucket", _explode_endpoints()).distinct(), labels
        )
        if not members.where("crowded").isEmpty():
            members = self._in_split_buckets(self._thinned(members), labels)
        edge_limit, is_first_round = FIRST_RAYS, True
        while not members.isEmpty():
            is_deferred = F.col("crowded") & F.lit(is_first_round)
            edges = self._further_stars(
                _assign_tiles(members, first_column_only=is_deferred), edge_limit
            )
            if not edges.isEmpty():
                verified_edges = self._confirmed(edges.where("NOT held_back"))
                labels = self._merged(labels.toDF("a", "b"), verified_edges)
            pending_edges = self._still_apart(edges.where("held_back"), labels)
            pending_buckets = pending_edges.select("bucket").union(
                members.where(is_deferred).select("bucket")
            )
            if pending_buckets.isEmpty():
                break
            members = members.join(
                self.scratch.materialize(pending_buckets.distinct()), "bucket", "semi"
            )
            members = self._in_split_buckets(members.select("bucket", "doc_id"), labels)
            edge_limit = edge_limit * EDGE_LIMIT_GROWTH_FACTOR
            is_first_round = False
        return labels

    def _confirmed(self, edges: DataFrame) -> DataFrame:
        """Filter materialized edges (a, b) to those that meet the similarity threshold.

        Only the shingle sets of their endpoints are shuffled.
        """
        pairs = edges.select("a", "b").distinct()
        for endpoint in "ab":
            sets = self.sets.select("doc_id", "shingles").toDF(
                endpoint, f"set_{endpoint}"
            )
            pairs = pairs.join(
                sets.join(broadcast_if_small(edges.select(endpoint)), endpoint, "semi"),
                endpoint,
            )
        intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
        total_size = F.size("set_a").cast("long") + F.size("set_b")
        verified_edges = pairs.where(self.rule.allows(intersection_size, total_size))
        return self.scratch.materialize(verified_edges.select("a", "b"))

    def _merged(self, existing_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
        edges = existing_edges.unionByName(new_edges)
        coalesced_edges = edges.coalesce(1 + edges.count() // EDGES_PER_CHUNK)
        return connected_components(coalesced_edges, self.scratch).selectExpr(
            "node AS doc_id", "component"
        )

    def _still_apart(self, edges: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the edges whose endpoints are not known to be in the same component."""
        if edges.isEmpty():
            return edges
        labelled_edges = edges.join(labels.toDF("a", "of_a"), "a", "left")
        labelled_edges = labelled_edges.join(labels.toDF("b", "of_b"), "b", "left")
        return self.scratch.materialize(
            labelled_edges.where("(of_a = of_b) IS NOT TRUE")
        )

    def _further_stars(self, tiled_members: DataFrame, rays: int) -> DataFrame:
        """Generate candidate edges (bucket, a, b) between the components in each tile."""
        with_bitmaps = tiled_members.join(self.sets.drop("shingles"), "doc_id")
        tiles = with_bitmaps.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
        screen_partition = partial(_screen_candidates, rule=self.rule, rays=rays)
        return self.scratch.materialize(
            tiles.mapInArrow(screen_partition, from_arrow_schema(_EDGE_SCHEMA))
        )

    def _in_split_buckets(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return (bucket, doc_id) rows of buckets spanning several components, with bucket counts."""
        members = members.join(broadcast_if_small(labels), "doc_id", "left")
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        component_sizes = members.groupBy("bucket", "component").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("centres"),
        )
        split_buckets = self.scratch.materialize(bucket_stats.where("centres > 0"))
        with_counts = self.scratch.materialize(
            members.join(broadcast_if_small(split_buckets), "bucket")
        )
        return with_counts.withColumn("crowded", F.col("centres") > TILE_DOCUMENTS)

    def _thinned(self, members: DataFrame) -> DataFrame:
        """Prune `crowded` buckets without losing matches, and return (bucket, doc_id) rows.

        Heavily edited copies and templated pages inflate buckets without being near duplicates. A
        document that cannot reach the threshold on frequent shingles alone is removed from such a
        bucket. Any match of it must share a rare shingle, so each rare shingle becomes a small bucket.
        """
        crowded_members = members.where("crowded").select("bucket", "doc_id")
        sets = self.sets.join(
            crowded_members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        postings = sets.select(F.explode("shingles").alias("bucket"), "doc_id")
        shingle_counts = postings.groupBy("bucket").count()
        frequent_shingles = self.scratch.materialize(
            shingle_counts.where(F.col("count") > TILE_DOCUMENTS)
        )
        rare_postings = self.scratch.materialize(
            postings.join(broadcast_if_small(frequent_shingles), "bucket", "anti")
        )

        sizes = sets.groupBy("doc_id").agg(
            F.min("size").alias("size"), F.sum("size").alias("all")
        )
        sizes = sizes.join(
            rare_postings.groupBy("doc_id").count(), "doc_id", "left"
        ).fillna(0)
        with_sizes = self.scratch.materialize(crowded_members.join(sizes, "doc_id"))
        min_sizes = self.scratch.materialize(
            with_sizes.groupBy("bucket").agg(F.min("size").alias("min"))
        )
        can_match = self.rule.allows(
            F.col("all") - F.col("count"), F.col("size") + F.col("min")
        )
        retained_members = with_sizes.join(
            broadcast_if_small(min_sizes), "bucket"
        ).where(can_match)
        member_dfs = (members.where("NOT crowded"), retained_members, rare_postings)
        return union(df.select("bucket", "doc_id") for df in member_dfs)


_TILE_KEYS = ("bucket", "row", "column")

# A `held_back` edge is a placeholder for the deferred candidate edges of centre `a`. If they all
# lead to the same component, `b` is a document in that component.
_EDGE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "a": pa.int64(), "b": pa.int64(), "held_back": pa.bool_()}
)


def _explode_endpoints() -> Column:
    return F.explode(F.array("a", "b")).alias("doc_id")


def _assign_tiles(members: DataFrame, first_column_only: Column) -> DataFrame:
    """Replicate each member to one column of its bucket's tile grid, and each centre also to one row."""
    n_rows, n_columns = (
        F.ceil(F.col(count_col) / TILE_DOCUMENTS)
        for count_col in ("centres", "members")
    )
    row, column = (
        F.pmod(F.xxhash64("bucket", "doc_id"), count) for count in (n_rows, n_columns)
    )
    is_centre = F.col("component") != F.col("largest")
    last_column = F.when(first_column_only, 0).otherwise(n_columns - 1)
    column_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda i: F.array(i, column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), last_column), lambda i: F.array(row, i)
    )
    tiles = F.array_union(
        F.when(column <= last_column, column_tiles).otherwise(F.array()),
        F.when(is_centre, row_tiles).otherwise(F.array()),
    )
    tile = F.col("place")
    return members.withColumn("place", F.explode(tiles)).select(
        "bucket",
        "doc_id",
        "component",
        tile[0].alias("row"),
        tile[1].alias("column"),
        (is_centre & (tile[0] == row)).alias("is_centre"),
        (tile[1] == column).alias("is_member"),
    )


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_batches(batches):
        sets = build_shingle_sets(texts, similarity.shingle_words)
        has_words = sets.sizes() > 0
        buckets = band_buckets(sets, similarity.bands, similarity.band_size)[has_words]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes(),
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in sets.each()
                ],
                "buckets": pa.ListArray.from_arrays(
                    offsets(has_words * similarity.bands),
                    buckets.ravel().view(np.int64),
                ),
            }
        )


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in row_batches(batches):
        sets = build_shingle_sets(texts, width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sets.sizes(),
                "shingles": pa.ListArray.from_arrays(
                    sets.bounds, sets.hashes.view(np.int64)
                ),
                "parity": [
                    build_parity_bitmap(shingles).tobytes() for shingles in sets.each()
                ],
            }
        )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig, rays: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, tile_rows in groupby(rows, itemgetter(*_TILE_KEYS)):
        if edges := list(_generate_candidate_edges(list(tile_rows), rule, rays)):
            yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)


def _generate_candidate_edges(
    tile_rows: list[dict], rule: SimilarityConfig, rays: int
) -> Iterator[dict]:
    """Yield the top `rays` edges per centre in a tile that pass the size and parity bitmap filters."""
    members = [row for row in tile_rows if row["is_member"]]
    sizes = np.array([member["size"] for member in members])
    components = np.array([member["component"] for member in members])
    bitmaps_by_width = {}

    def get_folded_bitmap(row: dict, width: int) -> np.ndarray:
        parity = np.frombuffer(row["parity"], np.uint64)
        return (
            fold_bitmap(parity, width)
            if len(parity) >= width
            else np.zeros(width, np.uint64)
        )

    for centre in (row for row in tile_rows if row["is_centre"]):
        centre_size = centre["size"]
        passes_size_filter = rule.allows(
            np.minimum(sizes, centre_size), sizes + centre_size
        )
        candidates = np.flatnonzero(
            passes_size_filter & (components != centre["component"])
        )
        if not len(candidates):
            continue
        width = parity_bitmap_width(min(centre_size, int(sizes[candidates].min())))
        if width not in bitmaps_by_width:
            bitmaps_by_width[width] = np.stack(
                [get_folded_bitmap(member, width) for member in members]
            )
        differing_bits = np.bitwise_count(
            bitmaps_by_width[width][candidates] ^ get_folded_bitmap(centre, width)
        )
        total_sizes = sizes[candidates] + centre_size
        max_overlap = (total_sizes - differing_bits.sum(axis=1, dtype=np.int64)) // 2
        eligible = np.flatnonzero(rule.allows(max_overlap, total_sizes))
        ranked_candidates = candidates[
            eligible[np.argsort(-max_overlap[eligible] / total_sizes[eligible])]
        ]
        edge = {"bucket": centre["bucket"], "a": centre["doc_id"]}
        for candidate in ranked_candidates[:rays]:
            yield edge | {"b": members[candidate]["doc_id"], "held_back": False}
        if deferred_components := set(components[ranked_candidates[rays:]]):
            yield edge | {
                "b": (
                    deferred_components.pop() if len(deferred_components) == 1 else None
                ),
                "held_back": True,
            }
