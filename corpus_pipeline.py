"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the output of the previous stage and the corpus table directory, from which it reads side inputs.
All stages except the last preserve the input schema. See each stage's operator for how it handles nulls, duplicate
rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.decontamination import drop_contaminated
from reelmill.llm.frames import unpack_row, pack_row
from reelmill.llm.mixing import mix_sources, word_count
from reelmill.llm.near_duplicates import drop_near_duplicates
from reelmill.llm.quality import drop_low_quality, fit_log_ratios
from reelmill.llm.queries import SOURCE_WEIGHTS, encode_and_index, trusted_documents
from reelmill.llm.tables import read_table
from reelmill.scratch import checkpoint_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to those marked good in ``labels``."""
    return drop_low_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id. Rows without an id stay."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to match the source weights. Copies keep the original id."""
    packed_df = docs.select("source", pack_row(docs))
    return unpack_row(
        mix_sources(packed_df, SOURCE_WEIGHTS, size=word_count("row.text")).rows
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files in the shared directory and return the file index."""
    return encode_and_index(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
