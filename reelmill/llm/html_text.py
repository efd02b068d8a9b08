"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

Each task pre-aggregates its pages into one wrapper per host and structure. These partial wrappers are aligned in two
stages, ordered by structure hash, so even a skewed host with a third of all pages is distributed like any other and
the result is independent of partitioning. Each page is then aligned with its host's wrapper to separate the article
from boilerplate.

All pages are used, however large or unusual. Wrapper size and per-page extraction time therefore grow with the
amount of distinct markup on the host.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import as_bytes, batch_slices, text_udf, unpack_row, pack_row
from reelmill.llm.html_tokens import tokenize
from reelmill.llm.main_content import find_article_blocks
from reelmill.llm.wrappers import Pattern, align, from_json, parse_page, to_json
from reelmill.operators.joins import salted_join
from reelmill.scratch import checkpoint_table

GROUPS_PER_HOST = 256
WRAPPERS_PER_BATCH = 500
MAX_BROADCAST_BYTES = 2**25

PARTIAL = "host STRING, structure BIGINT, wrapper STRING"
PARTIAL_LAYOUT = pa.schema(
    {"host": pa.string(), "structure": pa.int64(), "wrapper": pa.string()}
)


def host_of(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, with or without a scheme. Return an empty string for null."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``url``, with a JSON ``wrapper`` inferred from its pages' ``html``."""
    partial = pages.select(host_of("url").alias("host"), "html").mapInArrow(
        _reduce_pages, PARTIAL
    )
    grouped = _align_groups(
        partial.withColumn("group", F.pmod("structure", F.lit(GROUPS_PER_HOST)))
    )
    return _align_groups(grouped.withColumn("group", F.lit(0))).select(
        "host", "wrapper"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace a ``text`` column containing the article extracted from each page's ``html``.

    Blocks appear in document order, one per line, with entities decoded and whitespace collapsed; a line break tag
    ends a block. Null HTML and pages without an article produce empty text. Pages without a URL are treated as one
    host. All rows are processed, including duplicates. ``wrappers`` may come from an earlier crawl; if a host has no
    wrapper, each of its pages falls back to its own structure.
    """
    wrappers = checkpoint_table(infer_wrappers(pages)) if wrappers is None else wrappers
    rows = pages.select(
        host_of("url").alias("host"),
        F.xxhash64("url", "html").alias("salt"),
        pack_row(pages),
    )
    if (
        wrappers.agg(F.sum(F.octet_length(F.concat("host", "wrapper")))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        joined = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        joined = salted_join(rows, wrappers, ["host"], spread_by="salt", how="left")
    text = text_udf(_extract_batch, "text STRING")("row.html", "wrapper")["text"]
    return unpack_row(joined.withColumn("text", text), "text")


def main_text(page: str, wrapper: Pattern | None = None) -> str:
    """Extract the article text from a single page."""
    pattern, blocks = parse_page(tokenize(page))
    return "\n".join(
        [
            blocks[i]
            for i in find_article_blocks(
                align(wrapper, pattern) if wrapper else pattern
            )
        ]
    )


def _extract_batch(pages: list[bytes], wrappers: list[str | None]):
    load = lru_cache(maxsize=64)(from_json)
    return [
        [
            main_text(page.decode(errors="replace"), wrapper and load(wrapper))
            for page, wrapper in zip(pages, wrappers)
        ]
    ]


def _to_record_batches(
    wrappers: Iterable[tuple[tuple[str, int], Pattern]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "structure": key, "wrapper": to_json(wrapper)}
        for (host, key), wrapper in wrappers
    )
    return (
        pa.RecordBatch.from_pylist(list(batch), PARTIAL_LAYOUT)
        for batch in batched(rows, WRAPPERS_PER_BATCH)
    )


def _reduce_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pages by host and structure. Identical structures align slot by slot, so order is irrelevant."""
    merged: dict[tuple[str, int], Pattern] = {}
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["html"])
    ):
        for host, page in zip(rows["host"].to_pylist(), as_bytes(rows["html"])):
            pattern, _ = parse_page(
                tokenize(page.decode(errors="replace")), numbered=False
            )
            key = host, xxhash.xxh3_64_intdigest(pattern.expression().encode()) >> 1
            merged[key] = align(merged[key], pattern) if key in merged else pattern
        if len(merged) >= WRAPPERS_PER_BATCH:
            yield from _to_record_batches(merged.items())
            merged.clear()
    yield from _to_record_batches(merged.items())


def _align_groups(partial: DataFrame) -> DataFrame:
    """Merge wrappers by host and ``group``, streaming over sorted rows. ``group`` becomes the output ``structure``."""

    def align_group(rows: Iterator[dict]) -> Pattern:
        by_structure = groupby(rows, lambda row: row["structure"])
        return reduce(
            align,
            (
                reduce(align, (from_json(row["wrapper"]) for row in group))
                for _, group in by_structure
            ),
        )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, lambda row: (row["host"], row["group"]))
        return _to_record_batches(
            (key, align_group(group_rows)) for key, group_rows in groups
        )

    sorted_df = partial.repartition("host", "group").sortWithinPartitions(
        "host", "group", "structure"
    )
    return sorted_df.mapInArrow(align_partition, PARTIAL)
