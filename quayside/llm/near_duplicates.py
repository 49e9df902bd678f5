"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its tokens, the coordinate-value pairs of its signature. Two signatures
   with t matches still share a token after each drops its t - 1 most frequent, so only the rest,
   the prefix, is joined. Most documents have no shared prefix token and need no further work.
3. Assign each posting list to the bucket (``home``) of its most typical document, the anchor. This
   co-locates the many posting lists of a near-duplicate cluster. Matches are counted within each
   bucket using only the signatures.
4. Shuffle text only for documents with enough matches, and verify their edges. Verification runs
   in tiles of bounded size, each of which returns a spanning forest rather than all pairs.
5. If a bucket has several tiles, replicate its anchor to each, which connects most of a large
   cluster in linear time. Documents outside the anchor's component are then compared with the
   whole bucket, so tiling loses no edges.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quayside.llm.batches import to_list_array, map_slices, sizes_to_offsets
from quayside.llm.components import connected_components
from quayside.llm.documents import split_by_keys, select_texts
from quayside.llm.minhash import SimilarityConfig, Tile, abridged
from quayside.operators.lookup import join_lookup
from quayside.workspace import shuffle_tasks, stage

BLOCK_SHINGLES = 2**19

# Per-document overhead in a block, measured in shingles; this also bounds the rows per block.
_ROW_SHINGLES = 512


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    kept. A text that is null or has no words matches nothing. Rows with the same id belong to the
    same component. A row with a null id matches nothing, has a null component, and is kept.
    """
    texts = select_texts(docs)
    sketches = stage(_compute_sketches(texts, config))
    deduplicated, edges = _deduplicate_sketches(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    )
    buckets = _group_prefixes_by_anchor(stage(_compute_prefixes(deduplicated, config)))
    members = stage(
        buckets.join(deduplicated.select("doc_id", "n_shingles", "abridged"), "doc_id")
    )

    num_blocks = ceil(F.sum(col("n_shingles") + _ROW_SHINGLES) / block_shingles)
    large_buckets = stage(
        members.groupBy("home").agg(num_blocks.alias("blocks")).where("blocks > 1")
    )
    members = stage(
        _prune_members(join_lookup(members, large_buckets, ["home"]), config)
    )
    candidates, _ = split_by_keys(texts, stage(members.select("doc_id").distinct()))
    candidates = stage(candidates.distinct())

    edges = edges.union(
        _find_duplicate_edges(_build_anchor_tiles(members), candidates, config)
    )
    roots = connected_components(edges)
    if not large_buckets.isEmpty():
        tiles = _build_cross_component_tiles(
            members.dropna(subset="blocks"), roots, num_blocks
        )
        roots = connected_components(
            roots.union(_find_duplicate_edges(tiles, candidates, config))
        )

    grouped = _with_root(
        sketches.select("doc_id", "n_shingles"), roots, "doc_id", "component_id"
    )
    return grouped.withColumn("kept", equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that ``near_duplicate_groups`` keeps, with exact duplicates removed."""
    row_counts = near_duplicate_groups(docs, config).groupBy("doc_id", "kept").count()
    affected = stage(row_counts.where("NOT kept OR count > 1"))
    _, unique_docs = split_by_keys(docs, affected.select("doc_id"))
    if affected.where("kept").isEmpty():
        return unique_docs
    repeated_docs, _ = split_by_keys(docs, affected.where("kept").select("doc_id"))
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = config.shingle_sets(batch["text"])
        signatures = [config.signature(shingles) for shingles in shingle_sets]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, shingle_sets)),
            "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            "abridged": list(map(abridged, signatures)),
            "signature": to_list_array(
                np.concatenate(signatures), sizes_to_offsets(list(map(len, signatures)))
            ),
        }

    digest_schema = "fingerprint binary, abridged binary, signature array<long>"
    return map_slices(
        texts, sketch_batch, f"doc_id long, n_shingles long, {digest_schema}"
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges from duplicates to their originals."""
    by_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("rows")
    )
    duplicate_fingerprints = stage(by_fingerprint.where("rows > 1").drop("rows"))
    joined = join_lookup(sketches, duplicate_fingerprints, ["fingerprint"])
    originals = joined.where("doc_id = original").dropDuplicates(["fingerprint"])
    edges = joined.where("doc_id <> original").select("doc_id", "original")
    return joined.where("original IS NULL").unionByName(originals), edges


def _compute_prefixes(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's shared prefix tokens and summed log token frequency (``typical``)."""
    postings = sketches.select("doc_id", explode("signature").alias("token"))
    shared_tokens = stage(postings.groupBy("token").count().where("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "token")
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Both join sides are plain shuffles, so AQE can split the skewed partition of a hot token.
    return (
        postings.join(shared_tokens, "token")
        .withColumn("typical", F.sum(log("count")).over(doc_window))
        .withColumn("place", dense_rank().over(frequency_window))
        .where(col("place") >= config.least_matches)
        .select("token", "doc_id", "typical")
    )


def _group_prefixes_by_anchor(prefixes: DataFrame) -> DataFrame:
    """Group each document's ``prefix`` tokens by the anchor (``home``) of their posting lists."""
    by_token = prefixes.groupBy("token").agg(
        F.max(struct("typical", "doc_id"))["doc_id"].alias("home"),
        count("*").alias("size"),
    )
    anchors = stage(by_token.where("size > 1").drop("size"))
    members = prefixes.join(anchors, "token").groupBy("home", "doc_id")
    return members.agg(array_agg("token").alias("prefix"))


def _prune_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop members with no candidate pair, checking only buckets that fit in a single tile."""

    def prune_bucket(bucket: pa.Table) -> pa.Table:
        rows = bucket.combine_chunks().to_batches()[0]
        return bucket.filter(Tile(config, rows, posted=len(rows)).has_partner())

    pruned = _repartition_and_group(
        members.where("blocks IS NULL"), "home"
    ).applyInArrow(prune_bucket, members.schema)
    return pruned.union(members.where("blocks IS NOT NULL"))


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a bucket, replicating the anchor document to each."""
    num_blocks = coalesce("blocks", lit(1))
    hashed_block = array(_block_id(num_blocks))
    all_blocks = sequence(lit(0), num_blocks - 1)
    target_blocks = when(col("doc_id") == col("home"), all_blocks).otherwise(
        hashed_block
    )
    assigned = members.withColumn("block", explode(target_blocks))
    block = col("block")
    return assigned.withColumns(
        {"label": col("doc_id"), "posted": block, "probing": block}
    )


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, num_blocks: Column
) -> DataFrame:
    """Pair each block outside the anchor's component with every block of its bucket as a tile."""
    labelled = _with_root(
        _with_root(members, roots, "doc_id", "label"), roots, "home", "core"
    )
    side = when(col("label") == col("core"), "inside").otherwise("outside")
    with_side = stage(labelled.withColumn("side", side))
    block_counts = (
        with_side.groupBy("home").pivot("side", ["outside", "inside"]).agg(num_blocks)
    )

    num_outside = col("outside")
    num_inside = col("inside")
    is_outside = col("side") == "outside"
    block = when(is_outside, _block_id(num_outside)).otherwise(
        num_outside + _block_id(num_inside)
    )
    paired_blocks = sequence(
        lit(0), num_outside - 1 + when(is_outside, num_inside).otherwise(0)
    )
    return (
        join_lookup(with_side, stage(block_counts), ["home"])
        .dropna(subset="outside")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .withColumn("posted", greatest("block", "partner"))
        .withColumn("probing", least("block", "partner"))
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each tile's ``posted`` and ``probing`` blocks and return old-to-new label edges."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        indexed_first = tile.sort_by(
            [("block", "descending"), ("is_guest", "ascending")]
        )
        rows = indexed_first.combine_chunks().to_batches()[0]
        labels = rows["label"].to_numpy()
        block_ids = rows["block"].to_numpy()
        num_indexed, num_probes = (
            (block_ids == rows[side][0].as_py()).sum() for side in ("posted", "probing")
        )
        probe_rows = range(len(rows) - num_probes, len(rows))
        new_labels = Tile(config, rows, num_indexed).merge(
            rows["text"], labels, probe_rows
        )
        old_labels, first_indices = np.unique(
            labels[new_labels != labels], return_index=True
        )
        return pa.table(
            {
                "label": old_labels,
                "merged": new_labels[new_labels != labels][first_indices],
            }
        )

    joined = tiles.join(texts, "doc_id").withColumn(
        "is_guest", col("doc_id") != col("home")
    )
    return _repartition_and_group(joined, "home", "posted", "probing").applyInArrow(
        find_tile_edges, "label long, merged long"
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group across all shuffle tasks even for small inputs, since Python time dominates."""
    return df.repartition(shuffle_tasks(df.sparkSession), *keys).groupBy(*keys)


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = join_lookup(df, roots.toDF(node_col, root_col), [node_col])
    return joined.withColumn(root_col, coalesce(root_col, node_col))
