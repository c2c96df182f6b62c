"""Production settings for the corpus jobs, and the pipeline stages that turn raw documents into packed sequences.

Each stage takes the Spark session, the previous stage's output documents, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from shelfrank.llm.jaccard_join import drop_near_duplicates
from shelfrank.llm.language import fit_language_model
from shelfrank.llm.mixing import MixParams, mix, round_robin_weights
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.quality import QualityModel, fit_quality_model
from shelfrank.llm.tokenizer import tokenizer_file
from shelfrank.llm.url_filter import ALLOW, BLOCK
from shelfrank.sources.scratch import limit_read_buffers

RECORD_TOKENIZER = "word_bpe_49k.json"
RECORD_END_ID = 1
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_END_ID = 2
SEQUENCE_TOKENS = 1024
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])
MIX = MixParams(budget=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a quality model whose target distribution is the documents labelled high quality and not labelled toxic."""
    trusted = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return fit_quality_model(documents, trusted)


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no letters or have low similarity to every labelled language in the corpus."""
    limit_read_buffers(spark)
    return (
        fit_language_model(documents)
        .predict(_nest_original_row(documents))
        .filter("NOT rejected")
        .select("document.*")
    )


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the heuristic rules or score well below trusted text."""
    limit_read_buffers(spark)
    return (
        quality_model(spark, documents, data_dir)
        .judge(_nest_original_row(documents))
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    limit_read_buffers(spark)
    return drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample sources to match their target weights. Repeated documents keep their ``doc_id``."""
    limit_read_buffers(spark)
    return mix(documents, SOURCE_WEIGHTS, MIX)


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pack documents and return one row per chunk with its ``tokens``, their CRC-32, and its sequence id and offset."""
    limit_read_buffers(spark)
    chunks = pack_documents(
        documents, tokenizer_file(SEQUENCE_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(tokens) AS ids_crc32",
        "sequence_id",
        "offset",
        "tokens",
    )
    return chunks.selectExpr(*columns)


def _nest_original_row(documents: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``document`` struct so filter outputs cannot overwrite its columns."""
    return documents.select("text", struct("*").alias("document"))
