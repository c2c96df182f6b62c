"""Predefined corpus queries. Each takes a Spark session and a data directory, and processes its full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shelfrank.llm import recipe
from shelfrank.llm.embedding_dedup import cluster_embedding_duplicates
from shelfrank.llm.jaccard_join import cluster_near_duplicates
from shelfrank.llm.language import fit_language_model
from shelfrank.llm.mixing import plan_mix
from shelfrank.llm.recipe import read_table
from shelfrank.llm.token_counts import LengthHistogram, encoded_lengths
from shelfrank.llm.token_records import write_token_records
from shelfrank.llm.tokenizer import tokenizer_file
from shelfrank.llm.url_filter import classify_urls
from shelfrank.llm.warc import read_warc, resolve_revisits, write_warc
from shelfrank.sources.scratch import materialize, new_scratch_folder


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About a third are marked ``held_out`` and excluded from training."""
    held_out_expr = "crc32(CAST(doc_id AS string)) % 3 <=> 1 AS held_out"
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_expr, "text", "lang"
    )
    return (
        fit_language_model(documents.filter("NOT held_out"))
        .predict(documents.drop("lang"))
        .drop("text")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals."""
    documents = read_table(spark, data_dir, "documents")
    return LengthHistogram(
        encoded_lengths(documents, tokenizer_file(recipe.SEQUENCE_TOKENIZER))
    ).table()


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back each record's offset, token count and CRC-32."""
    documents = read_table(spark, data_dir, "documents")
    out_dir = new_scratch_folder(spark, "token-records")
    records = write_token_records(
        documents,
        out_dir,
        tokenizer_file(recipe.RECORD_TOKENIZER),
        recipe.RECORD_END_ID,
    )
    return records.read().select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to its host's trust and distrust scores."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        recipe.URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset assigned to each document chunk."""
    return recipe.pack_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).drop("tokens")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each record's metadata and payload size, resolving revisit records."""
    out_dir = new_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), out_dir)
    cols = ("page_id", "record_type", "record_id", "refers_to_id", "payload_digest")
    records = materialize(
        read_warc(spark, out_dir).selectExpr(
            *cols, "CAST(length(payload) AS long) AS payload_bytes"
        )
    )
    return resolve_revisits(records, ["page_id", "payload_bytes"]).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    mix_plan = plan_mix(documents, recipe.SOURCE_WEIGHTS, recipe.MIX)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, log-likelihood ratio and quality filter result."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = recipe.quality_model(spark, documents, data_dir).judge(documents)
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "log_ratio")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the representative kept for each cluster."""
    return cluster_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
