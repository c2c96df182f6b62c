"""Token count statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated by length. Totals, quantiles and truncated totals for any context limit
are then derived from suffix sums over the histogram, without rescanning the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from shelfrank.llm.batches import bounded_slices
from shelfrank.llm.tokenizer import SharedTokenizer
from shelfrank.sources.scratch import materialize

# Suffix sums are partitioned into bands of this many lengths. Texts have under 2^31 tokens, bounding the band count.
BAND_WIDTH = 1 << 14


def encoded_lengths(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``n_tokens`` for each untruncated ``text``, excluding special tokens. Null and empty texts count as 0."""
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            _, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch({"n_tokens": np.diff(offsets)})

    return documents.select(col("text").cast("string")).mapInArrow(
        count_tokens, "n_tokens long"
    )


class LengthHistogram:
    """Document counts by ``n_tokens``. Duplicate rows are counted, and empty input produces an empty histogram."""

    def __init__(self, lengths: DataFrame):
        counts = materialize(
            lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
        )
        self._counts = counts.selectExpr(
            "*", "n_tokens * n_docs AS tokens", f"n_tokens DIV {BAND_WIDTH} AS band"
        )
        self._later_bands: dict[int, tuple[int, int]] = {}
        self.total_docs = self.total_tokens = 0
        for band, docs, tokens in sorted(
            self._counts.groupBy("band").sum("n_docs", "tokens").collect(), reverse=True
        ):
            self._later_bands[band] = (self.total_docs, self.total_tokens)
            self.total_docs += docs
            self.total_tokens += tokens

    def table(self) -> DataFrame:
        """Return one row of statistics per distinct length.

        ``docs_at_least`` and ``tokens_at_least`` are the suffix sums. ``quantile`` is the fraction of documents at
        or below this length, and ``truncated_tokens`` is the token total after truncating every document to it.
        """
        entries = ", ".join(
            f"{band}L, array({docs}L, {tokens}L)"
            for band, (docs, tokens) in self._later_bands.items()
        )
        higher_band_totals = expr(
            f"CAST(map({entries}) AS map<long, array<long>>)[band]"
        )
        suffix_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
        suffix_sums = self._counts.select(
            "n_tokens",
            "n_docs",
            (F.sum("n_docs").over(suffix_window) + higher_band_totals[0]).alias(
                "docs_at_least"
            ),
            (F.sum("tokens").over(suffix_window) + higher_band_totals[1]).alias(
                "tokens_at_least"
            ),
            lit(self.total_docs).cast("long").alias("total_docs"),
            lit(self.total_tokens).cast("long").alias("total_tokens"),
        )
        return suffix_sums.selectExpr(
            "*",
            "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        )

    def quantiles(self, probabilities: Sequence[float]) -> dict[float, int | None]:
        """Return the nearest-rank length quantile for each probability. Values are None if there are no documents."""
        ranks = [
            math.ceil(Fraction(str(probability)) * self.total_docs)
            for probability in probabilities
        ]
        docs_at_most = expr("total_docs - docs_at_least + n_docs")
        row = (
            self.table()
            .select(
                *(F.min(when(docs_at_most >= rank, col("n_tokens"))) for rank in ranks)
            )
            .first()
        )
        return dict(zip(probabilities, row or ()))

    def truncated_totals(self, limits: Sequence[int]) -> dict[int, int]:
        """Return the total token count after truncating documents to each context limit."""
        # The excess peaks at the first length above the limit, whose suffix sums cover all documents over the limit.
        excess_exprs = (
            f"greatest(max(tokens_at_least - {int(limit)}L * docs_at_least), 0)"
            for limit in limits
        )
        excess_tokens = self.table().selectExpr(*excess_exprs).first()
        return {
            limit: self.total_tokens - excess
            for limit, excess in zip(limits, excess_tokens or ())
        }
