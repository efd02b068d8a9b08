"""Queries that run each corpus operator with standard settings on a data directory, returning one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.backoff import score_corpus
from reelmill.llm.decontamination import find_contamination
from reelmill.llm.html_text import extract_main_text
from reelmill.llm.licenses import find_licenses
from reelmill.llm.mixing import mix_sources, cyclic_weights
from reelmill.llm.near_duplicates import find_similar_groups
from reelmill.llm.passages import remove_repeated_passages
from reelmill.llm.quality import assess_quality, fit_log_ratios
from reelmill.llm.sharding import assign_shards
from reelmill.llm.tables import read_table
from reelmill.llm.token_files import (
    default_tokenizer_path,
    index_token_files,
    write_token_files,
)
from reelmill.scratch import new_scratch_path

SOURCE_WEIGHTS = cyclic_weights(3, 1, 2)
SHARDS = 24


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def encode_and_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to ``path`` (a new scratch path by default), then read them back to build an index."""
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, default_tokenizer_path())
    return index_token_files(docs.sparkSession, path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched item IDs."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_count = F.size("item_ids").cast("bigint").alias("n_items")
    item_digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", item_count, item_digest, "contaminated"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mix, and their shard positions (``places``)."""
    usage = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "places"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the position and wording differences of every notice."""
    licenses = find_licenses(_texts(spark, data_dir))
    return licenses.select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        "licenses",
        "notices",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: those that five-word shingles link at a similarity of 0.75."""
    return find_similar_groups(_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    return score_corpus(_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum after a shuffle into shards balanced by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    return remove_repeated_passages(_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, trusted-to-corpus log-likelihood ratio and ``kept`` flag."""
    docs = _texts(spark, data_dir)
    return assess_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, data_dir))
    ).drop("text")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, token count and checksum."""
    return encode_and_index(_texts(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
