"""End-to-end pipeline from raw tables to marts, online features, a retrained model and published recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame

from shelfrank.features.online import OnlineTable
from shelfrank.plans.warehouse import get_build_id, build_models
from shelfrank.serving.service import recommend_for_accounts
from shelfrank.settings import LIVE_EXPERIMENT
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.tables import CommitMarker
from shelfrank.training.als import DEFAULT_PARAMS, AlsParams
from shelfrank.training.registry import Registry, Run
from shelfrank.training.run import train


def refresh_recommendations(
    source: Namespace,
    target: Namespace,
    online: OnlineTable,
    registry: Registry,
    as_of: datetime,
    params: AlsParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Rebuild all outputs from the raw tables in ``source`` and return recommendations for every account.

    The ``recommendations`` table in ``target`` is replaced only once the new results are complete. Until then,
    rerunning with the same arguments skips the completed stages.
    """
    build_id = get_build_id(source, as_of, target.table("recommendations"))
    build_models(source, target, as_of, build_id)
    online.push(target.read("mart_user_features"), CommitMarker(f"refresh {build_id}"))
    run = Run.named(build_id, LIVE_EXPERIMENT, params)
    if not registry.is_finished(run.run_id):
        train(target.read("fact_events"), registry, run)
    return target.store(
        "recommendations",
        recommend_for_accounts(target.read("dim_users"), registry.served()),
    )
