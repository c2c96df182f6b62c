"""Near-duplicate embedding detection using cross-polytope LSH, with candidate pairs verified in double precision.

Identical vectors are collapsed into one node. In every table, each node is indexed in its primary bucket and queries
all the buckets it probes. Oversized buckets are split into blocks, and each block pair (tile) is a task. A pair of
nodes can collide several times but only counts at its first collision, so pairs are never materialized as rows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    xxhash64,
)

from shelfrank.llm.batches import runs
from shelfrank.llm.columns import attach, digest
from shelfrank.llm.components import LinkSummary, duplicate_groups
from shelfrank.llm.cross_polytope import (
    CrossPolytope,
    padded_width,
    rescale_rows,
    visits,
)
from shelfrank.sources.scratch import Workspace, materialize

_VALID_EMBEDDING_CONDITION = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_INDEX_ROWS_PER_MATMUL = 128


@dataclass(frozen=True)
class EmbeddingParams:
    """LSH settings. ``recall`` is the target recall for pairs exactly at ``threshold``, regardless of input size.

    The bucket count scales to index about ``bucket_rows`` vectors per bucket, and the table count to maintain recall.
    """

    threshold: float = 0.93
    recall: float = 0.999
    probes: int = 4
    bucket_rows: int = 256
    block_rows: int = 2048
    seed: int = 0


def cluster_embedding_duplicates(
    vectors: DataFrame, params: EmbeddingParams = EmbeddingParams()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row (``vec_id``, ``embedding``, ``label``).

    Rows match if they have the same label and dimension and their cosine similarity is at least the threshold.
    Identical vectors always match, including duplicate rows. A row matches nothing if its label is null, or its vector
    is null, empty, all zeros or has a null or non-finite element. ``component_id`` is the smallest non-null id in the
    connected component, and ``kept`` marks rows with that id. Other columns are ignored; empty input returns no rows.
    """
    vector_key = digest(to_json(struct("label", "embedding")))
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    valid_vectors = rows.filter(_VALID_EMBEDDING_CONDITION)
    hashers = _build_hashers(valid_vectors, params)
    by_vector = valid_vectors.groupBy(
        vector_key.alias("identity"), "label", "embedding"
    )
    deduped = by_vector.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    with Workspace(vectors.sparkSession) as workspace:
        nodes = workspace.store(
            _with_hash_codes(deduped, hashers).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        summaries = workspace.store(
            _verify_candidates(_in_tiles(nodes, params, workspace), hashers, params)
        )
        groups = duplicate_groups(
            nodes.select("identity", "node", "copies", "first_id"), summaries, workspace
        )
        groups = materialize(groups.select("identity", "n_links", "component_id"))
    clustered = attach(rows, vector_key, groups).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _build_hashers(
    valid_vectors: DataFrame, params: EmbeddingParams
) -> dict[int, CrossPolytope]:
    """Build a hasher for each embedding dimension, sized for its most frequent label."""
    label_counts = valid_vectors.groupBy(
        size("embedding").alias("dimension"), "label"
    ).count()
    hashers = {}
    for dimension, max_count in (
        label_counts.groupBy("dimension").max("count").collect()
    ):
        width = padded_width(dimension)
        bits = max(
            width.bit_length(), math.ceil(math.log2(max_count / params.bucket_rows))
        )
        hashers[dimension] = CrossPolytope(width, bits, params.probes, 1, params.seed)
    calibrated = {
        hasher: hasher.with_recall(params.recall, params.threshold)
        for hasher in set(hashers.values())
    }
    return {dimension: calibrated[hasher] for dimension, hasher in hashers.items()}


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _with_hash_codes(
    vectors: DataFrame, hashers: Mapping[int, CrossPolytope]
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_codes(embeddings: pa.Array) -> pa.Array:
        dimensions = embeddings.value_lengths().to_numpy()
        codes_by_row = {}
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            probes = hashers[dimension].probes(_to_matrix(embeddings.take(indices)))
            codes_by_row.update(zip(indices.tolist(), probes.reshape(len(indices), -1)))
        return pa.array(
            [codes_by_row[i] for i in range(len(embeddings))], pa.list_(pa.int64())
        )

    return vectors.withColumns(
        {"dimension": size("embedding"), "codes": compute_codes("embedding")}
    )


def _in_tiles(
    nodes: DataFrame, params: EmbeddingParams, workspace: Workspace
) -> DataFrame:
    """Replicate each node per probed bucket and, in oversized buckets, per block pair that includes its block."""
    entries = nodes.selectExpr("*", "posexplode(codes) AS (probe, code)").drop("codes")
    entries = entries.selectExpr(
        "*",
        f"probe DIV {params.probes} AS table",
        f"probe % {params.probes} = 0 AS at_home",
    )
    bucket = xxhash64("label", "dimension", "table", "code")
    n_blocks = ceil(count("*") / params.block_rows).alias("n_blocks")
    oversized_buckets = workspace.store(
        entries.groupBy(bucket.alias("bucket")).agg(n_blocks).filter("n_blocks > 1")
    )
    replicated = (
        attach(entries, bucket, oversized_buckets)
        .fillna(1, ["n_blocks"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS partner",
        )
    )
    return replicated.selectExpr(
        "*", "least(block, partner) AS one", "greatest(block, partner) AS other"
    )


def _verify_candidates(
    tiles: DataFrame, hashers: Mapping[int, CrossPolytope], params: EmbeddingParams
) -> DataFrame:
    def verify_tile(tile_key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        dimension, table, left, right = (value.as_py() for value in tile_key[:4])
        return _links_among(
            members.sort_by("node"),
            hashers[dimension],
            table,
            left == right,
            params.threshold,
        )

    tile_cols = ["dimension", "table", "one", "other", "label", "code"]
    members = tiles.select(
        *tile_cols, "block", "at_home", "node", "copies", "embedding"
    )
    return members.groupBy(*tile_cols).applyInArrow(verify_tile, LinkSummary.SCHEMA)


def _links_among(
    members: pa.Table,
    hasher: CrossPolytope,
    table: int,
    same_block: bool,
    threshold: float,
) -> pa.Table:
    """Compare each indexed vector with all vectors in its own block if ``same_block``, else in the other block."""
    summary = LinkSummary(members["node"].to_numpy(), members["copies"].to_numpy())
    vectors = rescale_rows(_to_matrix(members["embedding"].combine_chunks()))
    norms = np.linalg.norm(vectors, axis=1)
    blocks = members["block"].to_numpy()
    primary_rows = np.flatnonzero(members["at_home"].to_numpy())
    codes = None
    for start, end in runs(np.arange(len(primary_rows)) // _INDEX_ROWS_PER_MATMUL):
        chunk = primary_rows[start:end]
        index_rows, query_rows = np.nonzero(
            vectors[chunk] @ vectors.T / np.outer(norms[chunk], norms) >= threshold
        )
        index_rows = chunk[index_rows]
        pair_mask = (
            index_rows != query_rows
            if same_block
            else blocks[index_rows] != blocks[query_rows]
        )
        if pair_mask.any():
            codes = hasher.probes(vectors) if codes is None else codes
            summary.add(
                *_deduplicate_candidate_pairs(
                    index_rows[pair_mask], query_rows[pair_mask], codes, table
                )
            )
    return summary.table()


def _deduplicate_candidate_pairs(
    index_rows: np.ndarray, query_rows: np.ndarray, codes: np.ndarray, table: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier table. Mutual collisions count in the smaller node's primary bucket."""
    for i in range(table + 1):
        index_codes = codes[index_rows, i]
        query_codes = codes[query_rows, i]
        reverse_hit = visits(index_codes, query_codes)
        seen = (
            reverse_hit & (query_rows < index_rows)
            if i == table
            else reverse_hit | visits(query_codes, index_codes)
        )
        index_rows = index_rows[~seen]
        query_rows = query_rows[~seen]
    return index_rows, query_rows
