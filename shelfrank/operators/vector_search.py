"""Exact top-k vector search without materializing the query-item cross join.

Queries have ``factors`` and ``excluded``, an array of item keys to omit from their results. Items have ``factors``.
All other columns of both sides pass through to the result, alongside the rank and the ``score``.

Items that pass a size check are broadcast, and the queries are scored within their partitions, with no shuffle.
Otherwise both sides are split into tiles, and the top matches of each tile are merged.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct
from pyspark.sql.types import ArrayType, StructType

from shelfrank.functions.arrays import split_batches, positions_within_groups, to_lists
from shelfrank.functions.scoring import ItemScorer
from shelfrank.operators.checks import collect_if_small
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.operators.tiles import apply_in_tiles
from shelfrank.sources.scratch import materialize

_INPUT_COLUMNS = ("factors", "excluded")

_Kernel = Callable[[ItemScorer, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class VectorSearch:
    """A search for the top ``count`` matches, numbered in the column ``rank``.

    Keys are unique bigint columns, and ties go to the smaller key. If ``within`` names a non-null column
    of both sides, queries are scored only against items with the same value.
    """

    query_key: str
    item_key: str
    count: int
    rank: str
    within: str | None = None
    scorer: Callable[[pa.Table, str], ItemScorer] = ItemScorer
    max_broadcast_items: int = 100_000
    tile_rows: int = 20_000

    def best_lists(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per query, with its top items in rank order in the possibly empty array ``matches``."""
        local_items = collect_if_small(items, self.max_broadcast_items)
        if local_items is not None:
            return self._with_broadcast(
                queries, local_items, self._lists, self._list_schema(queries, items)
            )
        queries = materialize(queries)
        keys = [*self._groups, self.query_key]
        per_tile = self.best_items_per_tile(
            queries.select(*keys, *_INPUT_COLUMNS), materialize(items)
        )
        top_k = self._merge(per_tile, self.query_key, self.item_key)
        match = struct(*(column for column in top_k.columns if column not in keys))
        match_lists = top_k.groupBy(keys).agg(
            sort_array(collect_list(match)).alias("matches")
        )
        all_queries = queries.drop(*_INPUT_COLUMNS).join(match_lists, keys, "left")
        return all_queries.withColumn("matches", coalesce("matches", array()))

    def best_items(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return each query's top items, one row per match."""
        return _explode_matches(self.best_lists(queries, items))

    def best_items_per_tile(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return each query's top items per tile, for callers with custom merge logic."""
        return _explode_matches(
            self._in_tiles(
                queries, items, self._lists, self._list_schema(queries, items)
            )
        )

    def best_queries(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return each item's top queries. Each task emits at most ``count`` rows per item to the merge."""
        schema = StructType(
            [*queries.drop(*_INPUT_COLUMNS).schema, *self._match_schema(items)]
        )
        local_items = collect_if_small(items, self.max_broadcast_items)
        if local_items is not None:
            candidates = self._with_broadcast(
                queries, local_items, self._leading_queries, schema
            )
        else:
            candidates = self._in_tiles(
                materialize(queries), materialize(items), self._leading_queries, schema
            )
        return self._merge(candidates, self.item_key, self.query_key)

    @property
    def _groups(self) -> list[str]:
        return [self.within] if self.within else []

    def _merge(self, matches: DataFrame, key: str, tiebreaker: str) -> DataFrame:
        return top_n_per_group(
            matches,
            [*self._groups, key],
            f"score DESC, {tiebreaker}",
            self.count,
            self.rank,
        )

    def _match_schema(self, items: DataFrame) -> StructType:
        schema = StructType().add(self.rank, "integer")
        for field in items.drop(*_INPUT_COLUMNS, *self._groups).schema:
            schema.add(field.name, field.dataType)
        return schema.add("score", "double")

    def _list_schema(self, queries: DataFrame, items: DataFrame) -> StructType:
        return StructType([*queries.drop(*_INPUT_COLUMNS).schema]).add(
            "matches", ArrayType(self._match_schema(items))
        )

    def _with_broadcast(
        self, queries: DataFrame, items: pa.Table, kernel: _Kernel, schema: StructType
    ) -> DataFrame:
        bc_items = queries.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return kernel(self.scorer(bc_items.value, self.item_key), batches)

        def search_per_group(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_scorer = cache(
                lambda key: self.scorer(
                    _filter_equal(bc_items.value, self.within, key), self.item_key
                )
            )
            for batch in batches:
                for group in batch[self.within].unique().to_pylist():
                    yield from kernel(
                        get_scorer(group), [_filter_equal(batch, self.within, group)]
                    )

        return queries.mapInArrow(search_per_group if self.within else search, schema)

    def _in_tiles(
        self, queries: DataFrame, items: DataFrame, kernel: _Kernel, schema: StructType
    ) -> DataFrame:
        def search(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
            results = list(
                kernel(self.scorer(item_block, self.item_key), query_block.to_batches())
            )
            return pa.Table.from_batches(results) if results else pa.table({})

        keys = self.query_key, self.item_key
        return apply_in_tiles(
            queries, items, keys, search, schema, self.tile_rows, self.within
        )

    def _matches(
        self,
        scorer: ItemScorer,
        item_indices: np.ndarray,
        ranks: np.ndarray,
        scores: np.ndarray,
    ) -> dict:
        """Build the ``_match_schema`` columns for the given item indices and zero-based ranks."""
        items = _drop_columns(scorer.items, *_INPUT_COLUMNS, *self._groups).take(
            item_indices
        )
        item_columns = {
            name: items[name].combine_chunks() for name in items.schema.names
        }
        return {
            self.rank: pa.array(ranks + 1, pa.int32()),
            **item_columns,
            "score": pa.array(scores),
        }

    def _lists(
        self, scorer: ItemScorer, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, scorer.chunk_rows):
            rows, columns, scores = scorer.best_items(chunk, self.count)
            matches = pa.record_batch(
                self._matches(scorer, columns, positions_within_groups(rows), scores)
            )
            match_lists = to_lists(
                matches.to_struct_array(), np.bincount(rows, minlength=chunk.num_rows)
            )
            yield _drop_columns(chunk, *_INPUT_COLUMNS).append_column(
                "matches", match_lists
            )

    def _leading_queries(
        self, scorer: ItemScorer, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Maintain a running top-k per item. Scores below an item's current k-th score are pruned before sorting."""
        thresholds = np.full(len(scorer.keys), np.finfo(np.float64).min)
        pending: list[pa.RecordBatch] = []
        for chunk in split_batches(batches, scorer.chunk_rows):
            scores = scorer.scores(chunk)
            rows, columns = np.nonzero(scores >= thresholds)
            candidates = (
                _drop_columns(chunk, *_INPUT_COLUMNS)
                .take(rows)
                .append_column("_item", pa.array(columns))
            )
            pending.append(
                candidates.append_column("_score", pa.array(scores[rows, columns]))
            )
            if sum(batch.num_rows for batch in pending) > 2 * self.count * len(
                thresholds
            ):
                top_k, ranks = self._leaders(pending)
                kth_matches = top_k.filter(ranks == self.count - 1)
                thresholds[np.asarray(kth_matches["_item"])] = np.asarray(
                    kth_matches["_score"]
                )
                pending = [top_k]
        if pending:
            top_k, ranks = self._leaders(pending)
            matches = self._matches(
                scorer, np.asarray(top_k["_item"]), ranks, np.asarray(top_k["_score"])
            )
            queries = _drop_columns(top_k, "_item", "_score")
            yield pa.record_batch(
                dict(zip(queries.schema.names, queries.columns)) | matches
            )

    def _leaders(
        self, candidates: list[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        sort_keys = [
            ("_item", "ascending"),
            ("_score", "descending"),
            (self.query_key, "ascending"),
        ]
        ranked = pa.concat_batches(candidates).sort_by(sort_keys)
        ranks = positions_within_groups(np.asarray(ranked["_item"]))
        return ranked.filter(ranks < self.count), ranks[ranks < self.count]


def _explode_matches(match_lists: DataFrame) -> DataFrame:
    return match_lists.selectExpr("* EXCEPT (matches)", "inline(matches)")


def _drop_columns(
    table: pa.Table | pa.RecordBatch, *columns: str
) -> pa.Table | pa.RecordBatch:
    return table.select([name for name in table.schema.names if name not in columns])


def _filter_equal(
    table: pa.Table | pa.RecordBatch, column: str, value: object
) -> pa.Table | pa.RecordBatch:
    return table.filter(pc.equal(table[column], value))
