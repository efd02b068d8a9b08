"""DuckDB reference SQL for the source and film table profiling queries."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import CATALOG_CTE, MOVIES_CTES, INFOBOX_CTES


def _per_column(aggregate: str, table: str, value_column: str) -> str:
    """Build a subquery that aggregates each column of ``table`` and returns one row per column."""
    return f"(UNPIVOT (SELECT {aggregate} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE {value_column})"


def _text_cells(table: str) -> str:
    """Build a subquery that unpivots ``table`` to (field, text), with a row per field even for an empty table."""
    return f"""(
        FROM (SELECT COLUMNS(* EXCLUDE (src_order))::VARCHAR
            FROM (FROM {table} UNION ALL BY NAME SELECT 0 AS src_order))
        UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(*))))"""


PROFILE_SOURCES = f"""
WITH {INFOBOX_CTES},
all_cells AS (
    SELECT 'wiki' AS source, field, nullif(value_json, 'null') AS text, (SELECT count(*) FROM wiki_records) AS row_count
    FROM cells
    UNION ALL SELECT 'catalog', field, text, (SELECT count(*) FROM catalog_rows) FROM {_text_cells("catalog_rows")}
    UNION ALL SELECT 'ratings', field, text, (SELECT count(*) FROM ratings) FROM {_text_cells("ratings")})
SELECT source, field, row_count, (row_count - sum(n))::BIGINT AS null_count, count(text) AS distinct_count,
    max(n) AS top_count, null_count * 10 >= row_count * 9 AS is_sparse
FROM (SELECT *, count(text) AS n FROM all_cells GROUP BY ALL) GROUP BY source, field, row_count"""

STAGE_ROW_COUNTS = f"""
WITH {MOVIES_CTES}
SELECT stage, row_count,
    CASE WHEN stage NOT LIKE '%raw' THEN lag(row_count) OVER (ORDER BY step) - row_count END AS rows_lost
FROM (
    SELECT 1 AS step, 'wiki_raw' AS stage, count(*) AS row_count FROM wiki_records
    UNION ALL SELECT 2, 'wiki_linked', count(*) FROM verdicts WHERE verdict IN ('series', 'film')
    UNION ALL SELECT 3, 'wiki_films', count(*) FROM verdicts WHERE verdict = 'film'
    UNION ALL SELECT 4, 'wiki_unique', count(*) FROM infoboxes
    UNION ALL SELECT 5, 'catalog_raw', count(*) FROM catalog_rows
    UNION ALL SELECT 6, 'catalog_not_adult', count(*) FROM catalog_rows WHERE adult = 'False'
    UNION ALL SELECT 7, 'catalog_clean', count(*) FROM catalog
    UNION ALL SELECT 8, 'joined', count(*) FROM joined
    UNION ALL SELECT 9, 'movies', count(*) FROM movies
    UNION ALL SELECT 10, 'ratings_raw', count(*) FROM ratings)"""

NULL_PROFILE = f"""
WITH {INFOBOX_CTES}
SELECT column_name, non_null_count, n - non_null_count AS null_count, null_count * 10 >= n * 9 AS is_sparse
FROM {_per_column("count(COLUMNS(*))", "infoboxes", "non_null_count")}, (SELECT count(*) AS n FROM infoboxes)"""

TABLE_INFO = f"""
WITH {MOVIES_CTES},
types AS (SELECT row_number() OVER () AS place, * FROM {_per_column("typeof(first(COLUMNS(*)))", "movies", "type")})
SELECT place::INTEGER AS column_no, column_name,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(type) END AS data_type,
    non_null_count, (SELECT count(*) FROM movies) - non_null_count AS null_count
FROM types JOIN {_per_column("count(COLUMNS(*))", "movies", "non_null_count")} USING (column_name)"""

CONSTANT_COLUMNS = f"""
WITH {MOVIES_CTES} SELECT * FROM {_per_column("count(DISTINCT [COLUMNS(*)]) = 1", "flagged_movies", "is_constant")}"""

DESCRIBE_NUMERIC = f"""
WITH {CATALOG_CTE}, numbers AS (SELECT runtime, budget, revenue, popularity, vote_average, vote_count FROM catalog)
SELECT field, count(*) AS value_count, {sql.summary("x")}
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM numbers) ON COLUMNS(*) INTO NAME field VALUE x) GROUP BY field"""

HISTOGRAM = sql.ten_bin_histogram(
    f"WITH {CATALOG_CTE} SELECT runtime AS x FROM catalog WHERE runtime <> 0",
    "value_count",
)
