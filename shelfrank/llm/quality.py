"""Quality filtering with heuristic rules and a hashed n-gram log-likelihood ratio, using only DataFrame operations.

Unigrams and bigrams are hashed into buckets and counted separately for trusted documents and the full corpus. A
document's score is the log ratio of the two multinomials, averaged over its n-grams (Xie et al., 2023).
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.functions.expressions import exprs, let
from shelfrank.llm.columns import WORD, attach, null_to_empty, with_struct_fields, words
from shelfrank.sources.scratch import Workspace

SYMBOL = "[#*$%&|<>]"
# Match alphanumeric runs or runs of other visible characters, so markup is tokenized separately from words.
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+"
# Weights are fixed-point integers (thousandths of a nat), so document sums are exact and identical across machines.
_WEIGHT_UNIT = 1000


@dataclass(frozen=True)
class QualityParams:
    """Heuristic thresholds, model size, and the allowed score margin below trusted text.

    ``max_trusted`` caps the labelled documents in the target distribution; the corpus distribution uses all documents.
    ``smoothing`` is a pseudo-count that shrinks the ratio of rare buckets towards 1. ``margin`` is in nats per n-gram.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    buckets: int = 1 << 15
    max_trusted: int = 100_000
    smoothing: float = 2.0
    margin: float = 0.4


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-bucket log ratios in thousandths of a nat, and the minimum passing score."""

    params: QualityParams
    weights: tuple[int, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per n-gram over the full text, or 0 if it has no n-grams."""
        # Pass the weights as a single literal, which Spark parses once during query planning.
        weights = from_json(
            lit(json.dumps(self.weights, separators=(",", ":"))), "array<int>"
        )

        def token_weight(token: Column, next_token: Column) -> Column:
            unigram, bigram = _buckets(token, next_token, self.params.buckets)
            return weights[unigram] + weights[bigram]

        def mean_weight(tokens: Column) -> Column:
            token_weights = zip_with(tokens, _next_tokens(tokens), token_weight)
            total = aggregate(
                token_weights, lit(0).cast("long"), lambda acc, x: acc + x
            )
            return total / greatest(size(tokens), lit(1)) / (2 * _WEIGHT_UNIT)

        return let(_tokens(text), mean_weight)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the ``text_statistics`` fields, ``log_ratio``, ``base_failed`` and ``kept`` without a shuffle.

        A row is kept if it passes the heuristic rules and scores at least the threshold. A null text has no words
        and therefore fails. Identical texts get identical results. Other columns are preserved and existing output
        columns are overwritten.
        """
        params, text = self.params, col("text")
        with_stats = with_struct_fields(
            documents, text_statistics(text, params.repeat_window)
        )
        scored = with_struct_fields(
            with_stats, struct(self.score(text).alias("log_ratio"))
        )
        too_repetitive = 100 * col("n_repeat_words") > params.max_repeat_percent * col(
            "n_words"
        )
        flagged = scored.withColumn(
            "base_failed", (col("n_words") < params.min_words) | too_repetitive
        )
        return flagged.withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= self.threshold)
        )


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, params: QualityParams = QualityParams()
) -> QualityModel:
    """Fit a model by counting n-grams in all ``documents`` and the ``trusted`` subset (by ``doc_id``) in one pass.

    Duplicate texts are weighted to count once in total, so good text is not penalized for being copied often. The
    threshold is ``margin`` below the mean leave-one-out score of trusted text. Without any trusted text, all weights
    are 0 and only the heuristic rules reject documents.
    """
    ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(params.max_trusted)
    )
    with Workspace(documents.sparkSession) as workspace:
        target = workspace.store(ids.withColumn("trusted", lit(True)))
        flagged = attach(
            _with_duplicate_weights(documents.select("doc_id", "text"), workspace),
            col("doc_id"),
            target,
        )
        by_bucket = ngram_buckets(flagged, params.buckets).groupBy("bucket")
        counts = workspace.store(
            by_bucket.agg(
                *exprs("sum(IF(trusted, share, 0)) AS target", "sum(share) AS raw")
            )
        )
        target_fraction = (
            counts.select(try_divide(F.sum("target"), F.sum("raw"))).first()[0] or 0.0
        )

        def log_ratio(target_count: Column) -> Column:
            # Exclude the n-gram being scored from the corpus count so it does not bias its own score.
            expected = (col("raw") - 1) * target_fraction
            return F.round(
                _WEIGHT_UNIT
                * log((target_count + params.smoothing) / (expected + params.smoothing))
            )

        weights = dict(
            counts.select("bucket", log_ratio(col("target")).cast("int")).collect()
        )
        held_out_total = F.sum(
            col("target") * log_ratio(greatest(col("target") - 1, lit(0)))
        )
        baseline = (
            counts.filter("target > 0")
            .select(held_out_total / F.sum("target") / _WEIGHT_UNIT)
            .first()[0]
            or 0.0
        )
    return QualityModel(
        params,
        tuple(weights.get(b, 0) for b in range(params.buckets)),
        baseline - params.margin,
    )


def _with_duplicate_weights(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a ``share`` weight of 1 / n, where n is the number of rows with the same text."""
    text_hash = xxhash64("text")
    duplicates = workspace.store(
        documents.groupBy(text_hash.alias("text_hash")).count().filter("count > 1")
    )
    return attach(documents, text_hash, duplicates).selectExpr(
        *documents.columns, "1 / coalesce(count, 1) AS share"
    )


def ngram_buckets(df: DataFrame, n_buckets: int) -> DataFrame:
    """Explode ``text`` into one row per n-gram, replacing it with the n-gram's hash ``bucket``.

    Unlike higher-order functions, generators support whole-stage codegen and stream their rows into an aggregation.
    """
    tokens = col("tokens")
    pairs = inline(arrays_zip(tokens, _next_tokens(tokens))).alias("token", "following")
    exploded = df.withColumn("tokens", _tokens(col("text"))).select("*", pairs)
    bucket = explode(array(*_buckets(col("token"), col("following"), n_buckets)))
    return exploded.select(*df.drop("text").columns, bucket.alias("bucket"))


def _tokens(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(_TOKEN), 0)


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _buckets(token: Column, next_token: Column, n_buckets: int) -> list[Column]:
    """Return a token's case-sensitive unigram and bigram buckets. The last token is paired with an empty string.

    Bigrams of two identical tokens share bucket 0, as each is too rare on its own to learn a repetition penalty.
    """
    unigram, bigram = (
        pmod(xxhash64(token, *rest), lit(n_buckets))
        for rest in ([], [null_to_empty(next_token)])
    )
    return [unigram, when(token == next_token, 0).otherwise(bigram)]


def text_statistics(text: Column, repeat_window: int) -> Column:
    """Return a struct of five counts computed over the full text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated window,
    including its first occurrence).
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_statistics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(tokens, repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), compute_statistics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _hashes(tokens: Column) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def _pair_hashes(hashes: Column, offset: int) -> Column:
    """Hash each element together with the element ``offset`` positions later."""
    leading = F.slice(hashes, 1, greatest(size(hashes) - offset, lit(0)))
    return transform(leading, lambda value, i: xxhash64(value, hashes[i + offset]))


def _window_hashes(tokens: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` tokens by combining two half-width window hashes."""
    if width == 1:
        return _hashes(tokens)
    half_width = (width + 1) // 2
    return let(
        _window_hashes(tokens, half_width),
        lambda hashes: _pair_hashes(hashes, width - half_width),
    )


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the tokens covered by a repeated window. Sorting the windows keeps this near-linear in text length."""

    def repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_entries, i - 1)["hash"], get(sorted_entries, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(let(sort_array(entries), repeated_starts), count_covered)
        )

    return let(_window_hashes(tokens, width), count_repeated)
