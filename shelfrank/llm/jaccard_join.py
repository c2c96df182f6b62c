"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a PartEnum signature become candidates, with no false negatives.
3. Candidates are verified exactly, block by block (see ``jaccard_blocks``).
4. The edges found by each task are merged into connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from shelfrank.llm.batches import bounded_slices, limit_batch_bytes
from shelfrank.llm.columns import attach, digest, null_to_empty
from shelfrank.llm.components import duplicate_groups
from shelfrank.llm.jaccard_blocks import JaccardParams, Verifier
from shelfrank.llm.part_enum import PartEnum
from shelfrank.llm.shingles import shingle_sets
from shelfrank.operators import skew
from shelfrank.sources.scratch import Workspace, materialize

# Minimum number of distinct sets in a batch that must contain a shingle for it to count as common.
_MIN_BATCH_SHINGLE_FREQUENCY = 3


def cluster_near_duplicates(
    documents: DataFrame,
    params: JaccardParams = JaccardParams(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its cluster.

    Two rows match if the Jaccard similarity of their ``shingle_sets`` is at least the threshold. A text that is null
    or has no words matches nothing. Duplicate rows match each other, but rows that only share an id do not. Null ids
    sort last when choosing the smallest. Other columns are ignored, and empty input returns no rows.

    ``count_links`` adds ``n_links``, the number of other rows matched directly. This requires verifying every
    candidate pair, even within a cluster that is already known to be connected.
    """
    clustered = _assign_components(documents, params, count_links)
    return clustered.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, params: JaccardParams = JaccardParams()
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``cluster_near_duplicates`` cluster: the one with the smallest id."""
    duplicates = _assign_components(documents, params, count_links=False).filter(
        "n_links > 0"
    )
    singletons = attach(documents, _row_key(), duplicates.select("row_key"), "anti")
    representatives = attach(
        documents, _row_key(), duplicates.filter("leads").select("row_key"), "semi"
    )
    deduped = (
        representatives.groupBy(_row_key())
        .agg(F.first(struct("*")).alias("row"))
        .select("row.*")
    )
    return singletons.union(deduped)


def _row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows even when ids are null or duplicated."""
    return digest(
        concat(null_to_empty(col("doc_id")), lit(" "), null_to_empty(col("text")))
    )


def _assign_components(
    documents: DataFrame, params: JaccardParams, count_links: bool
) -> DataFrame:
    limit_batch_bytes(documents.sparkSession)
    texts = documents.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)")
    with Workspace(documents.sparkSession) as workspace:
        profiles = workspace.store(_build_profiles(texts, params))
        nodes = workspace.store(_nodes(profiles))
        common_shingles = documents.sparkSession.sparkContext.broadcast(
            _find_common_shingles(profiles, params)
        )
        sample = _compute_signatures(
            texts.sample(skew.SAMPLED_SHARE, seed=0), common_shingles, params
        )
        hot_keys = skew.find_hot_keys_in_sample(["signature"], sample)
        shared = workspace.store(
            _shared(_compute_signatures(texts, common_shingles, params), hot_keys)
        )
        candidates = workspace.store(
            nodes.join(
                shared.groupBy("set_hash").agg(F.min("anchor").alias("anchor")),
                "set_hash",
            )
        )
        candidate_texts = attach(
            texts, _row_key(), candidates.select("row_key", "node"), "inner"
        ).drop("doc_id")
        verifier = Verifier(
            candidates,
            candidate_texts.dropDuplicates(["node"]),
            shared,
            hot_keys,
            params,
            workspace,
        )
        summaries = verifier.every_link() if count_links else verifier.spanning_links()
        groups = duplicate_groups(nodes, summaries, workspace).selectExpr(
            "struct(set_hash, set_check) AS set_key",
            "n_links",
            "component_id",
            "IF(leads, row_key, NULL) AS leader",
        )
        clustered = attach(
            profiles, struct("set_hash", "set_check"), workspace.store(groups)
        ).selectExpr(
            "doc_id",
            "row_key",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "leader <=> row_key AS leads",
        )
        return materialize(clustered)


def _digest_shingle_sets(
    texts: pa.Array, params: JaccardParams
) -> tuple[list[bytes], dict[bytes, np.ndarray]]:
    """Return the 128-bit digest of each text's shingle set, and the distinct sets keyed by digest."""
    sets = shingle_sets(texts, params.shingle_words)
    digests = [xxh3_128_digest(shingles) for shingles in sets]
    return digests, dict(zip(digests, sets))


def _split_digests(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


def _build_profiles(texts: DataFrame, params: JaccardParams) -> DataFrame:
    """Build a narrow metadata row per document. The last row of each batch also lists the batch's frequent shingles."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            digests, sets = _digest_shingle_sets(batch["text"], params)
            shingles, counts = np.unique(
                np.concatenate(list(sets.values())).view(np.int64), return_counts=True
            )
            is_frequent = counts >= _MIN_BATCH_SHINGLE_FREQUENCY
            recurring = pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "holders"]
            )
            set_hash, set_check = _split_digests(digests)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "row_key", "n_bytes")},
                    "n_shingles": [len(sets[key]) for key in digests],
                    "set_hash": set_hash,
                    "set_check": set_check,
                    "recurring": pa.ListArray.from_arrays(
                        [0] * len(batch) + [len(recurring)], recurring
                    ),
                }
            )

    return texts.withColumns(
        {"row_key": _row_key(), "n_bytes": octet_length("text")}
    ).mapInArrow(
        profile_batches,
        "doc_id long, row_key binary, n_bytes int, n_shingles long, set_hash long, set_check long, "
        "recurring array<struct<shingle long, holders long>>",
    )


def _nodes(profiles: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its representative document."""
    first = expr("min(struct(doc_id IS NULL, doc_id, row_key, n_bytes)) AS first")
    by_set = (
        profiles.filter("n_shingles > 0")
        .groupBy("set_hash", "set_check")
        .agg(count("*").alias("copies"), first)
    )
    columns = (
        "monotonically_increasing_id() AS node",
        "first.doc_id AS first_id",
        "first.row_key",
        "first.n_bytes",
    )
    return by_set.selectExpr("set_hash", "set_check", "copies", *columns)


def _find_common_shingles(profiles: DataFrame, params: JaccardParams) -> np.ndarray:
    """Return the corpus's boilerplate shingles. A relative frequency cutoff limits them to ``max_common_shingles``."""
    recurring = profiles.select(inline("recurring"))
    min_count = recurring.select(F.sum("holders") / params.max_common_shingles).scalar()
    common = (
        recurring.groupBy("shingle")
        .agg(F.sum("holders").alias("total"))
        .filter(col("total") >= min_count)
    )
    return np.sort(
        common.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)
    )


def _compute_signatures(
    texts: DataFrame, common_shingles: Broadcast, params: JaccardParams
) -> DataFrame:
    """Return (``signature``, ``set_hash``) rows. Half a digest suffices as a key: collisions only add candidates."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scheme = PartEnum(params.threshold, common_shingles.value)
        for batch in bounded_slices(batches):
            _, sets = _digest_shingle_sets(batch["text"], params)
            if signatures := {
                key: scheme.sign(shingles)
                for key, shingles in sets.items()
                if len(shingles)
            }:
                yield pa.record_batch(
                    {
                        "signature": np.concatenate(list(signatures.values())).view(
                            np.int64
                        ),
                        "set_hash": np.repeat(
                            _split_digests(list(signatures))[0],
                            [len(s) for s in signatures.values()],
                        ),
                    }
                )

    return texts.select("text").mapInArrow(
        generate_signatures, "signature long, set_hash long"
    )


def _shared(signatures: DataFrame, hot_keys: skew.HotKeys) -> DataFrame:
    """Keep the rows whose signature occurs in multiple sets, and assign one ``anchor`` per signature.

    The anchor is the minimum ``set_hash``, so it tends to be lower for more frequent signatures. Hot signatures are
    assumed shared and derive an even lower anchor from the signature itself, so their rows can be salted across tasks.
    """
    is_hot = expr(hot_keys.condition)
    salted = signatures.withColumn(
        "salt", when(is_hot, spark_partition_id()).otherwise(-1)
    )
    window = Window.partitionBy("signature", "salt")
    with_bounds = salted.withColumns(
        {"low": F.min("set_hash").over(window), "high": F.max("set_hash").over(window)}
    )
    shared = with_bounds.filter("salt >= 0 OR low != high")
    anchor = (
        f"IF(salt >= 0, {-(2**63)}L + shiftrightunsigned(signature, 40), low) AS anchor"
    )
    return shared.selectExpr("signature", "set_hash", anchor)
