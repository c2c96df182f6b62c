"""Incremental model updates from the event stream between full training runs."""

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.expressions import exprs, create_small_dataframe
from shelfrank.operators.append_new import add_counts
from shelfrank.operators.checks import key_filter
from shelfrank.settings import LIVE_EXPERIMENT
from shelfrank.sources.scratch import Workspace
from shelfrank.sources.tables import KeyedTable, CommitMarker, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.training.als import DEFAULT_PARAMS, AlsParams, encode_products
from shelfrank.training.interactions import PAIR_KEYS, pair_strengths
from shelfrank.training.model import Model
from shelfrank.training.registry import Registry, Run
from shelfrank.training.warm_start import partial_update, with_new_products

_VERSION_SCHEMA = (
    "version int, run_id string, parent_run_id string, n_users bigint, refitted_users bigint, "
    "new_users bigint, new_products bigint, step double"
)


class ModelUpdates(StreamJob):
    """Publishes a new model version per batch, registered as a finished run for serving to load.

    Each batch writes all products, including new ones, but only the changed pairs and users.
    """

    @cached_property
    def versions(self) -> Table:
        """One row per published version, with its run id and counts of refitted and new users."""
        return Table(self.spark, f"{self.folder}/versions")

    def changed_users(self, base: Model) -> KeyedTable:
        """Return the table of users refitted since the ``base`` model."""
        return KeyedTable(
            self.spark, f"{self.folder}/since/{base.run_id}/users", ["user_id"]
        )

    def start(
        self,
        events: DataFrame,
        base: Model,
        registry: Registry,
        params: AlsParams = DEFAULT_PARAMS,
    ) -> list[StreamingQuery]:
        """Start the job on events that ``base`` was not trained on. ``params`` must be those used to fit ``base``.

        If restarted with a newer base model, the job updates that model and ignores previously consumed events.
        """
        return [
            self._to_table(
                events, self.versions, partial(self._publish, base, registry, params)
            )
        ]

    def _publish(
        self,
        base: Model,
        registry: Registry,
        params: AlsParams,
        events: DataFrame,
        marker: CommitMarker,
    ) -> None:
        published = [
            meta for meta in self.versions.notes() if meta["base"] == base.run_id
        ]
        model = registry.load(published[-1]["run_id"]) if published else base
        n_users = published[-1]["n_users"] if published else base.users.count()
        run = Run.named(
            str(marker), LIVE_EXPERIMENT, replace(params, iterations=1), model.run_id
        )
        with Workspace(self.spark) as workspace, registry.recording(run):
            batch_pairs = workspace.store(pair_strengths(events))
            model, n_new_products = with_new_products(
                model, batch_pairs, params.factors
            )
            pairs = workspace.store(
                self._history_of_active_users(base, model, batch_pairs, marker)
            )
            updates, metrics = partial_update(
                model, n_users, pairs, params.regularization
            )
            run.metrics, updates = (
                metrics | {"new_products": n_new_products},
                updates.narrowed(),
            )
            self.changed_users(base).upsert(updates.users, marker)
            registry.save_update(
                run.run_id, base, self.changed_users(base), updates.products
            )
        record = {
            "version": marker.number + 1,
            "run_id": run.run_id,
            "parent_run_id": model.run_id,
            **run.metrics,
        }
        meta = {
            "run_id": run.run_id,
            "base": base.run_id,
            "n_users": metrics["n_users"],
        }
        self.versions.append(
            create_small_dataframe(self.spark, [record], _VERSION_SCHEMA),
            marker,
            note=meta,
        )

    def _history_of_active_users(
        self, base: Model, model: Model, batch_pairs: DataFrame, marker: CommitMarker
    ) -> DataFrame:
        """Add the batch to the stored pair counts and return the full interaction history of its users.

        Each product that a user had already seen in the base model counts as one event.
        """
        pairs_table = KeyedTable(
            self.spark, f"{self.folder}/since/{base.run_id}/pairs", PAIR_KEYS
        )
        user_filter = key_filter(batch_pairs, "user_id")
        add_counts(pairs_table, batch_pairs, marker, user_filter)
        recent = encode_products(
            pairs_table.read(batch_pairs.select("user_id"), user_filter), model
        ).drop("product_id")
        seen = base.for_users(batch_pairs, user_filter).users.selectExpr(
            "user_id", "explode(seen_codes) AS product_code"
        )
        prior = seen.join(base.products, "product_code", "semi").selectExpr(
            "*", "1L AS strength"
        )
        return (
            recent.unionByName(prior)
            .groupBy("user_id", "product_code")
            .agg(*exprs("sum(strength) AS strength"))
        )
