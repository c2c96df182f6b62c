"""Build packed training sequences from raw documents: filter by language and quality, deduplicate, mix, pack."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import recipe
from shelfrank.sources.scratch import Workspace

STAGES = [
    ("language_id", recipe.keep_known_languages),
    ("quality_rules", recipe.keep_good_quality),
    ("jaccard_join", recipe.keep_one_of_near_duplicates),
    ("source_mixing", recipe.mix_sources),
    ("sequence_packing", recipe.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output as Parquet."""
    df = recipe.read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            stage_df = workspace.store(stage(spark, df, sf_dir))
            workspace.release(df)
            df = stage_df
        return workspace.keep(df)
