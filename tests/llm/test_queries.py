"""Tests for the predefined queries and the corpus pipeline on sample tables, synthetic rows and empty tables."""

import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

import corpus_pipeline
from reelmill.llm import queries, queries_sql
from reelmill.llm.mixing import mix_sources
from reelmill.llm.tables import SCHEMAS, read_table
from reelmill.scratch import checkpoint_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    table_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="near duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{sample_dir}/{table_name}.parquet'"
            )
        assert_rows_equal(query(spark, sample_dir), connection.execute(sql).fetchall())


def test_source_mix_reports_sampled_words_per_document(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_sizes = Counter()
    doc_sizes = [
        (doc_id, len(text.encode().split()))
        for doc_id, text in table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal([(row.doc_id, row.size) for row in rows], doc_sizes)
    for row in rows:
        assert row.taken == row.size * len(row.places or []) <= 2 * row.size
        sampled_sizes[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        1.5 * sum(size for _, size in doc_sizes)
    )
    assert all(
        word_count == pytest.approx(target, rel=0.01)
        for (_, target), word_count in sampled_sizes.items()
    )


def test_source_mix_reports_shard_and_slot_assignments(spark, tmp_path):
    rows = [
        (i, generate_text(i, 1 + i % 9), None, f"source {i % 3}") for i in range(600)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    sampled_sizes = Counter()
    assignments = defaultdict(list)
    for row in mix_sources(
        read_table(spark, data_dir, "documents"), queries.SOURCE_WEIGHTS
    ).rows.collect():
        sampled_sizes[row.doc_id] += len(row.text.split())
        assignments[row.doc_id].append((row.shard, row.slot))
    actual = (
        queries.source_mix(spark, data_dir)
        .select("doc_id", "taken", "places")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, sampled_sizes[doc_id], sorted(assignments[doc_id]))
        for doc_id in range(600)
    ]


def test_shards_report_size_and_checksum(spark, tmp_path):
    shards_df = queries.shuffled_shards(
        spark, write_corpus(tmp_path, documents=[(1, "é"), (2, None)])
    )
    expected = [
        (1, 10, zlib.crc32("é".encode()), "rows", 0, None),
        (2, 8, 0, "rows", 0, None),
    ]
    assert_rows_equal(shards_df.drop("shard"), expected)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {100 + i: generate_text(100 + i, 120) for i in range(60)}
    question = generate_text(999, 20)
    bad_docs = {
        200: generate_text(200, 600).replace(" ", "$$$ "),
        201: replace_words(clean_docs[100], 0, 1),
        202: clean_docs[101],
    }
    bad_docs[203] = f"{generate_text(203, 100)} {question}"
    rows = [
        (*row, None, f"source {i % 3}")
        for i, row in enumerate([*(clean_docs | bad_docs).items(), *EDGE_CASE_ROWS])
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(doc_id, 1, 0) for doc_id in clean_docs],
        benchmark=[(1, question)],
    )

    docs_df, id_counts_by_stage = (
        add_conflicting_columns(
            read_table(spark, data_dir, "documents"), "slot", "kept"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, checkpoint_table(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert filtered == Counter(
        [*clean_docs, 201, 202, 203, 6, 8, 8, 9, 9, None, -(2**63)]
    )
    assert filtered - deduplicated == Counter(
        [201, 202, 8, 9]
    ) and deduplicated - decontaminated == Counter([203])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert (
        Counter(
            row.doc_id
            for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
        )
        == mixed
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    index_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and index_df.isEmpty()
    )
