"""Helpers for building small test corpora. All text, addresses and pages in this directory are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.tables import SCHEMAS
from reelmill.scratch import checkpoint_table
from tests.support import create_df

SYLLABLES = "ka lo mi ren tu sha vé ßo ni por ed an is ül gra".split()
ARROW_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}


def generate_text(seed: int, word_count: int) -> str:
    """Generate words from random syllables. Different seeds have no significant n-gram overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_words(text: str, seed: int, edit_count: int) -> str:
    """Replace ``edit_count`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), edit_count):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "ÄÖ äö İstanbul no-break em 日本語のテキスト 🙂 é \x00nul\x7f \x1c\x85"),
    (6, generate_text(6, 30_000)),
    (7, "x" * 100_000),
    (8, generate_text(8, 70)),
    (8, generate_text(8, 70)),
    (9, generate_text(9, 70)),
    (9, generate_text(10, 70)),
    (None, generate_text(11, 70)),
    (None, None),
    (-(2**63), generate_text(12, 70)),
    (2**63 - 1, "again again again again again\nagain\n\n \n \nagain"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with operators' internal column names, plus one whose name needs quoting."""
    internal_names = "row key block bucket salt host wrapper size trusted row_hash _found place ids a.b".split()
    return df.withColumns(
        {
            name: F.create_map(F.lit("own"), F.lit(name))
            for name in [*internal_names, *names]
        }
    )


def add_extra_columns(df: DataFrame) -> DataFrame:
    """Add 40 literal columns and checkpoint the result to prevent constant folding."""
    return checkpoint_table(df.withColumns({f"extra_{i}": F.lit(i) for i in range(40)}))


def write_corpus(output_dir: Path, **tables: list) -> str:
    """Write every corpus table to Parquet from tuples. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (field, ARROW_TYPES[sql_type])
                for field, sql_type in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a corpus table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
