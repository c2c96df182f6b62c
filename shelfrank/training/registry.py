"""The registry of training runs: a log table, and one folder of artifacts per run."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import NAMESPACE_OID, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfrank.functions.expressions import create_small_dataframe
from shelfrank.functions.times import utc_now
from shelfrank.settings import LIVE_EXPERIMENT
from shelfrank.sources import files
from shelfrank.sources.tables import KeyedTable, Table
from shelfrank.training.als import AlsParams
from shelfrank.training.model import Model, get_served_run_id

RUN_SCHEMA = (
    "run_id string, experiment string, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "params struct<factors:int,regularization:double,iterations:int,seed:bigint>, "
    "metrics map<string,double>, parent_run_id string"
)


@dataclass
class Run:
    """Metadata for a training run. The job populates ``metrics``."""

    experiment: str
    params: AlsParams
    run_id: str = field(default_factory=lambda: uuid4().hex)
    parent_run_id: str | None = None
    metrics: dict[str, float | None] = field(default_factory=dict)

    @classmethod
    def named(
        cls,
        name: str,
        experiment: str,
        params: AlsParams,
        parent_run_id: str | None = None,
    ) -> "Run":
        """Create a run with a deterministic id based on its name and settings, so a resumed job can find it."""
        return cls(
            experiment,
            params,
            uuid5(NAMESPACE_OID, f"{name} {experiment} {params}").hex,
            parent_run_id,
        )


class Registry:
    """Tracks runs and their artifacts under ``folder``. Only finished runs are visible to serving."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = KeyedTable(spark, f"{folder}/log", ["run_id"])
        self._log_lock = threading.Lock()

    def runs(self) -> DataFrame:
        """Return the latest record for each run."""
        records = (
            self._log.read()
            if self._log.exists()
            else create_small_dataframe(self.spark, [], RUN_SCHEMA)
        )
        return records.selectExpr("*", "metrics['recall_at_10'] AS recall_at_10")

    def is_finished(self, run_id: str) -> bool:
        """Return whether the run finished successfully."""
        return (
            not self.runs()
            .filter((col("run_id") == run_id) & expr("status = 'FINISHED'"))
            .isEmpty()
        )

    @contextmanager
    def recording(self, run: Run) -> Iterator[Run]:
        """Log ``run`` as RUNNING, then as FINISHED if the block completes or FAILED if it raises."""
        start_time, status = utc_now(), "FAILED"
        self._record(run, status="RUNNING", start_time=start_time)
        try:
            yield run
            status = "FINISHED"
        finally:
            self._record(run, status=status, start_time=start_time, end_time=utc_now())

    def folder_of(self, run_id: str) -> str:
        """Return the path of a run's artifact folder."""
        return f"{self.folder}/runs/{run_id}"

    def artifact(self, run_id: str, name: str) -> Table:
        """Return a run's artifact table by name."""
        return Table(self.spark, f"{self.folder_of(run_id)}/{name}")

    def save_model(self, run_id: str, model: Model) -> Model:
        """Save a run's model and return it reloaded. Users are sorted by id to enable data skipping on lookups."""
        model = model.narrowed()
        users = model.users.select(
            "user_id", "factors", "seen_codes"
        ).sortWithinPartitions("user_id")
        self.artifact(run_id, "model_users").replace(users)
        products = model.products.select("product_code", "product_id", "factors")
        self.artifact(run_id, "model_products").replace(products)
        return self.load(run_id)

    def save_update(
        self, run_id: str, base: Model, changed_users: KeyedTable, products: DataFrame
    ) -> None:
        """Save a model without copying its users, by overlaying the current ``changed_users`` version on ``base``."""
        if not self.artifact(base.run_id, "model_products").exists():
            self.save_model(base.run_id, base)
        path = files.absolute(self.spark, changed_users.path)
        overlay = {
            "base": base.run_id,
            "users": path,
            "version": changed_users.version(),
        }
        self.artifact(run_id, "model_products").replace(products, note=overlay)

    def load(self, run_id: str) -> Model:
        """Load the model saved by a run, applying any user overlays."""
        products = self.artifact(run_id, "model_products")
        for overlay in filter(None, products.notes()):
            changed_users = KeyedTable(self.spark, overlay["users"], ["user_id"]).read(
                version=overlay["version"]
            )
            unchanged_users = self.load(overlay["base"]).users.join(
                changed_users, "user_id", "anti"
            )
            return Model(
                changed_users.unionByName(unchanged_users), products.read(), run_id
            )
        return Model(
            self.artifact(run_id, "model_users").read(), products.read(), run_id
        )

    def served(self, experiment: str = LIVE_EXPERIMENT) -> Model:
        """Load the model of the experiment's latest finished run, by start time."""
        return self.load(get_served_run_id(self.runs(), experiment))

    def last_trained(self, experiment: str = LIVE_EXPERIMENT) -> Model:
        """Like ``served``, but consider only runs trained from scratch (those with no parent run)."""
        return self.load(
            get_served_run_id(self.runs().filter("parent_run_id IS NULL"), experiment)
        )

    def _record(self, run: Run, **state) -> None:
        with self._log_lock:
            self._log.upsert(
                create_small_dataframe(self.spark, [asdict(run) | state], RUN_SCHEMA)
            )
