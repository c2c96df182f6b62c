"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits a few
centroids per language, and the centroid with the highest cosine similarity determines the prediction. Short texts
have low similarity to every centroid even in a known language, so the rejection threshold is adjusted for text size.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shelfrank.llm.batches import bounded_slices, limit_batch_bytes
from shelfrank.llm.columns import with_struct_fields
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.sources.scratch import Workspace

UNDETERMINED = "und"

_OTHER, _MARK, _LETTER = 0, 1, 2
_CHUNK_CHARACTERS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 20
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageParams:
    """Hyperparameters. ``sample_per_language`` caps the training sample and ``max_languages`` caps the model size.

    A text is rejected if its cosine similarity is below ``rejection_ratio`` times the expected value for its size.
    """

    longest_ngram: int = 4
    feature_bits: int = 15
    centroids_per_language: int = 4
    iterations: int = 8
    sample_per_language: int = 1000
    max_languages: int = 256
    rejection_ratio: float = 0.4


class NgramCounter:
    """Counts hashed character n-grams in normalized text.

    Text is lowercased, and each run of characters other than letters and combining marks is collapsed to one space.
    """

    def __init__(self, params: LanguageParams):
        self._longest = params.longest_ngram
        self._bits = params.feature_bits
        self._kinds = np.zeros(0, np.uint8)

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and counts for the full text. Both are empty if the text has no letters."""
        code_points = np.frombuffer(
            f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32
        )
        categories = self._kinds_up_to(int(code_points.max())).take(code_points)
        counts = np.zeros(1 << self._bits, np.int64)
        if categories.max() == _LETTER:
            in_word = categories != _OTHER
            chars = np.where(in_word, code_points, np.uint32(ord(" ")))[
                in_word | np.append(True, in_word[:-1])
            ]
            for start in range(0, len(chars), _CHUNK_CHARACTERS):
                counts += np.bincount(
                    self._features(chars, start), minlength=len(counts)
                )
        features = np.flatnonzero(counts > 0)
        return features, counts[features]

    def _features(self, chars: np.ndarray, start: int) -> np.ndarray:
        """Return the feature indices of the n-grams that begin in the chunk at offset ``start``."""
        chunk = chars[start : start + _CHUNK_CHARACTERS + self._longest - 1]
        hashes = [chunk * _HASH_MULTIPLIER]
        for offset in range(1, self._longest):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ chunk[offset:])
                * _HASH_MULTIPLIER
            )
        return np.concatenate(
            [ngram_hashes[:_CHUNK_CHARACTERS] for ngram_hashes in hashes]
        ) >> (32 - self._bits)

    def _kinds_up_to(self, max_code_point: int) -> np.ndarray:
        if max_code_point >= len(self._kinds):
            codes = range(min(2 * max_code_point, sys.maxunicode) + 1)
            categories = (
                {"L": _LETTER, "M": _MARK}.get(
                    unicodedata.category(chr(code))[0], _OTHER
                )
                for code in codes
            )
            self._kinds = np.fromiter(categories, np.uint8, len(codes))
        return self._kinds


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``centroids`` is features by centroids; ``languages`` and ``spreads`` match its columns.

    The expected cosine similarity between a text with m features and its centroid is ``sqrt(m / (m + spread))``.
    """

    params: LanguageParams
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: tuple[float, ...]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, using only each row's full ``text``.

        Null texts and texts without letters are rejected as ``und`` with score 0. Other rejected texts still report
        the nearest language, with ties broken by language name. An empty model predicts ``und`` and rejects only
        texts without letters. All rows and other columns are preserved; existing output columns are overwritten.
        """
        limit_batch_bytes(documents.sparkSession)
        params = self.params
        languages = self.languages
        spreads = self.spreads
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            (self.idf, self.centroids)
        )

        def classify(
            features: np.ndarray, counts: np.ndarray
        ) -> tuple[str, float, bool]:
            if not len(features) or not languages:
                return UNDETERMINED, 0.0, not len(features)
            idf, centroids = broadcast_weights.value
            similarities = _unit_vector(features, counts, idf) @ centroids.take(
                features, axis=0
            )
            best_idx = int(similarities.argmax())
            expected_score = np.sqrt(
                len(features) / (len(features) + spreads[best_idx])
            )
            score = min(float(similarities[best_idx]), 1.0)
            return (
                languages[best_idx],
                score,
                bool(score < params.rejection_ratio * expected_score),
            )

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = NgramCounter(params)
            for texts in batches:
                yield pa.array(
                    [classify(*counter.count(text.as_py())) for text in texts],
                    _PREDICTION,
                )

        return with_struct_fields(
            documents, predict_language(col("text").cast("string"))
        )


def fit_language_model(
    labelled: DataFrame, params: LanguageParams = LanguageParams()
) -> LanguageModel:
    """Fit a model on deduplicated ``text`` and ``lang`` pairs, skipping rows with a null language or no letters."""
    limit_batch_bytes(labelled.sparkSession)
    with Workspace(labelled.sparkSession) as workspace:
        examples = workspace.store(_counted(_sample(labelled, params), params))
        doc_frequencies = np.zeros(1 << params.feature_bits)
        feature_counts = (
            examples.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        idf = (1 + np.log((1 + examples.count()) / (1 + doc_frequencies))).astype(
            np.float32
        )
        clustered = examples.groupBy("lang").applyInArrow(
            lambda group: _cluster(group, idf, params),
            "lang string, spread double, centroid array<float>",
        )
        centroid_table = clustered.toArrow().sort_by("lang")
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(centroid_table), len(idf))
    )
    languages, spreads = (
        tuple(centroid_table[name].to_pylist()) for name in ("lang", "spread")
    )
    return LanguageModel(
        params, idf, np.ascontiguousarray(centroids.T), languages, spreads
    )


def _sample(labelled: DataFrame, params: LanguageParams) -> DataFrame:
    """Sample the distinct texts with the smallest hashes for each language, storing their rank in ``place``."""
    texts = labelled.selectExpr("CAST(lang AS string)", "CAST(text AS string)")
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    )
    counts = (
        texts.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(params.max_languages + 1)
        .collect()
    )
    if len(counts) > params.max_languages:
        raise ValueError(
            f"the labels name more than max_languages={params.max_languages} languages"
        )
    # Pre-filter to about 1.5x the sample size to keep the shuffle small, then apply the exact limit.
    fractions = create_map(
        *(
            lit(x)
            for lang, n in counts
            for x in (lang, 1.5 * params.sample_per_language / n)
        )
    )
    sampled = texts.filter(
        col("draw") < fractions.cast("map<string, double>")[col("lang")]
    )
    return top_n_per_group(
        sampled.dropDuplicates(["lang", "draw"]),
        ["lang"],
        "draw",
        params.sample_per_language,
        "place",
    )


def _counted(sample: DataFrame, params: LanguageParams) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(params)
        for batch in bounded_slices(batches):
            features, counts = map(
                pa.array,
                zip(*(np.int32(counter.count(text.as_py())) for text in batch["text"])),
            )
            yield batch.select(["lang", "place"]).append_column(
                "features", features
            ).append_column("counts", counts)

    return sample.mapInArrow(
        count_ngrams, "lang string, place int, features array<int>, counts array<int>"
    )


def _unit_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


def _cluster(examples: pa.Table, idf: np.ndarray, params: LanguageParams) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized with a balanced random assignment."""
    examples = examples.sort_by("place")
    features = [row.values.to_numpy() for row in examples["features"]]
    vectors = [
        _unit_vector(idx, row.values.to_numpy(), idf)
        for idx, row in zip(features, examples["counts"])
    ]
    n_centroids = min(
        params.centroids_per_language, max(len(examples) // _TEXTS_PER_CENTROID, 1)
    )

    def sum_by_cluster(labels: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(idf), labels.max() + 1), np.float32)
        for idx, vector, cluster in zip(features, vectors, labels):
            sums[idx, cluster] += vector
        return sums

    labels = np.arange(len(examples)) % n_centroids
    for _ in range(params.iterations):
        sums = sum_by_cluster(labels)
        centroids = sums / np.linalg.norm(sums, axis=0)
        nearest = [
            (vector @ centroids.take(idx, axis=0)).argmax()
            for idx, vector in zip(features, vectors)
        ]
        labels = np.unique(nearest, return_inverse=True)[1]

    sums = sum_by_cluster(labels)
    norms = np.linalg.norm(sums, axis=0)
    dot_products = np.array(
        [
            vector @ sums[idx, cluster]
            for idx, vector, cluster in zip(features, vectors, labels)
        ]
    )
    spread = _spread(
        dot_products, norms[labels], np.array([len(idx) for idx in features])
    )
    return pa.table(
        {
            "lang": [examples["lang"][0].as_py()] * len(norms),
            "spread": [spread] * len(norms),
            "centroid": list((sums / norms).T),
        }
    )


def _spread(
    dot_products: np.ndarray, norms: np.ndarray, n_features: np.ndarray
) -> float:
    """Return the median of ``n_features * tan(angle)^2``, using each text's angle to its leave-one-out centroid."""
    squared_dots = np.maximum(dot_products.astype(float) - 1, 1e-6) ** 2
    squared_norms = np.maximum(norms.astype(float) ** 2 - 2 * dot_products + 1, 1)
    return float(
        np.median(n_features * np.maximum(squared_norms / squared_dots - 1, 0))
    )
