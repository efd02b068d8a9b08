"""Write and read a tokenized corpus as compressed token ID files.

Token IDs are ranked by corpus frequency, so that the 256 most frequent take one byte, and the ranks are encoded
with ``vbyte``. A token file directory contains two Parquet tables:

- ``vocabulary``: ``rank``, ``token_id`` and ``occurrences`` for every token ID in the corpus;
- ``documents``: ``doc_id``, ``n_tokens`` and the ``control`` and ``data`` streams, sorted by ascending ``doc_id``
  across the numbered part files.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmill.llm.arrays import offsets
from reelmill.llm.frames import as_bytes, batches_of, cache_per_worker, batch_slices
from reelmill.llm.tokenizing import (
    TextEncoder,
    CachingWordEncoder,
    supports_word_caching,
)
from reelmill.llm.vbyte import decode, encode, from_binary_array, to_binary_array
from reelmill.operators.ordering import running_total
from reelmill.scratch import checkpoint_table, new_scratch_path

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1

VOCABULARY_SCHEMA = "rank INT, token_id BIGINT, occurrences BIGINT"
DOCUMENTS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, control BINARY, data BINARY"
RAW_IDS_SCHEMA = "doc_id BIGINT, ids BINARY"

# Larger batches have a lower proportion of distinct words to encode, but use more memory.
TOKENIZER_BATCH_BYTES = 2**22


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file, in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int = END_ID
) -> None:
    """Tokenize each row's full ``text``, append ``eos_id``, and write the token IDs to the new directory ``path``.

    A null or empty text is encoded as just ``eos_id``. Every row is written, including duplicates: null document
    IDs sort first, and rows that share an ID are ordered deterministically by content. Other columns are ignored.
    The tokenizer file is read on the calling machine.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = "<u2" if vocab_size <= 2**16 else "<u4"

    staging_path = new_scratch_path(spark, "token-ids")
    with batches_of(spark, TOKENIZER_BATCH_BYTES):
        _write(_tokenize(docs, tokenizer_json, eos_id, id_dtype), staging_path)
    raw_ids = spark.read.schema(RAW_IDS_SCHEMA).parquet(staging_path)

    occurrences = _count_ids(raw_ids, id_dtype, vocab_size)
    rank_to_id = np.argsort(-occurrences, kind="stable")[
        : np.count_nonzero(occurrences)
    ]
    ranks = np.arange(len(rank_to_id), dtype=np.int32)
    vocabulary = pa.table(
        {"rank": ranks, "token_id": rank_to_id, "occurrences": occurrences[rank_to_id]}
    )
    spark.createDataFrame(vocabulary, VOCABULARY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/vocabulary"
    )
    id_to_rank = np.zeros(vocab_size, np.uint32)
    id_to_rank[rank_to_id] = ranks

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["ids"])
        ):
            id_bytes, bounds = from_binary_array(chunk["ids"])
            counts = np.diff(bounds) // np.dtype(id_dtype).itemsize
            control, data = encode(id_to_rank.take(id_bytes.view(id_dtype)), counts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": counts,
                    "control": control,
                    "data": data,
                }
            )

    # Identical rows are interchangeable, so salt the sort key with their staging position to spread them across tasks.
    salted = raw_ids.withColumn(
        "tie", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    _write(
        salted.orderBy("doc_id", F.xxhash64("ids"), "tie").mapInArrow(
            compress, DOCUMENTS_SCHEMA
        ),
        f"{path}/documents",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers) and ``place``.

    ``place`` is a sort key that gives the order of the documents in the files.
    """
    vocabulary = (
        spark.read.schema(VOCABULARY_SCHEMA)
        .parquet(f"{path}/vocabulary")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = vocabulary["token_id"].to_numpy().astype("<u4")

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["data"])
        ):
            counts = chunk["n_tokens"].to_numpy()
            ids = rank_to_id.take(decode(chunk["control"], chunk["data"], counts))
            yield chunk.select(["doc_id", "n_tokens", "place"]).append_column(
                "ids", to_binary_array(ids, offsets(counts))
            )

    def parse_file_number(pattern: str):
        return F.regexp_extract("_metadata.file_name", pattern, 1).cast("bigint")

    sort_key = F.array(
        parse_file_number(r"^part-(\d+)"),
        parse_file_number(r"c(\d+)\."),
        "_metadata.row_index",
    )
    encoded_docs = (
        spark.read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{path}/documents")
        .withColumn("place", sort_key)
    )
    return encoded_docs.mapInArrow(
        decompress, "doc_id BIGINT, n_tokens BIGINT, place ARRAY<BIGINT>, ids BINARY"
    )


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all files and return each document's global token offset (``start``), ``n_tokens`` and ``ids_crc32``."""
    checksums = checkpoint_table(
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return running_total(checksums, ["place"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _write(df: DataFrame, path: str) -> None:
    # The binary values are effectively unique, so dictionary encoding and min/max statistics would be wasted work.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.compression.codec.zstd.level": "1",
    }
    options |= {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in ("ids", "control", "data")
    }
    df.write.options(**options).parquet(path, compression="zstd")


def _tokenize(
    docs: DataFrame, tokenizer_json: str, eos_id: int, id_dtype: str
) -> DataFrame:
    encoder_class = (
        CachingWordEncoder if supports_word_caching(tokenizer_json) else TextEncoder
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, encoder_class, tokenizer_json, id_dtype
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["text"], 2 * TOKENIZER_BATCH_BYTES)
        ):
            ids, bounds = get_encoder().encode(as_bytes(chunk["text"]))
            ids_with_eos = to_binary_array(
                np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, RAW_IDS_SCHEMA
    )


def _count_ids(raw_ids: DataFrame, id_dtype: str, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token ID. Each task, and finally the driver, holds ``vocab_size`` counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in (
            batch["ids"][row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["ids"])
        ):
            counts += np.bincount(
                from_binary_array(ids)[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = raw_ids.select("ids").mapInArrow(
        count_partition, "token_id BIGINT, seen BIGINT"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("seen").alias("seen")).toArrow()
    )
    occurrences = np.zeros(vocab_size, np.int64)
    occurrences[totals["token_id"].to_numpy()] = totals["seen"].to_numpy()
    return occurrences
