"""DuckDB reference queries that recompute the stored tables from the source data."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import (
    CATALOG_CTE,
    CREDITS_CTES,
    FIRST_PER_ID_CTE,
    MOVIES_CTES,
    INFOBOX_CTES,
    RATING_LINES_CTES,
    RECRAWL_CTE,
)

_ARRAY_COLUMNS = ("country", "distributor", *sql.CREDIT_COLUMNS.split(", "), "based_on")
_EXPORTS_CTE = f"exports AS ({sql.build_clean_catalog_query('catalog_updates')})"
_CURRENT_CATALOG_CTES = f"""{CATALOG_CTE}, {FIRST_PER_ID_CTE}, {_EXPORTS_CTE},
current_rows AS (
    SELECT * FROM (FROM first_per_id UNION ALL BY NAME FROM exports) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_date DESC NULLS LAST, src_order DESC) = 1)"""

LOAD_MOVIES_TABLE = f"""
WITH {MOVIES_CTES} SELECT * REPLACE ({", ".join(f"to_json({name})::VARCHAR AS {name}" for name in _ARRAY_COLUMNS)}) FROM movies"""

SINK_CREATE = f"WITH {CREDITS_CTES} SELECT * FROM credits"

SINK_APPEND = f"WITH {CATALOG_CTE}, {_EXPORTS_CTE} SELECT * FROM exports UNION ALL BY NAME SELECT * FROM catalog"

_ALL_RATINGS_CTES = f"{RATING_LINES_CTES}, all_ratings AS (FROM ratings UNION ALL BY NAME FROM rating_lines WHERE is_good)"

SINK_REPLACE = f"""
WITH {_ALL_RATINGS_CTES}
SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating
FROM all_ratings WHERE {sql.HAS_IDS} AND {sql.HAS_VALID_RATING} GROUP BY 1"""

RATINGS_BY_CATALOG_VERSION = f"""
WITH {CATALOG_CTE}, {FIRST_PER_ID_CTE}, {_EXPORTS_CTE}, {_ALL_RATINGS_CTES},
dated AS (
    SELECT * FROM (FROM first_per_id UNION ALL BY NAME FROM exports) WHERE id IS NOT NULL
    QUALIFY src_order = max(src_order) OVER (PARTITION BY id, export_date)),
versions AS (
    SELECT id, (row_number() OVER in_time)::INTEGER AS version_no, export_date AS valid_from,
        lead(export_date) OVER in_time AS valid_to, title, popularity, vote_count
    FROM dated WINDOW in_time AS (PARTITION BY id ORDER BY export_date NULLS FIRST)),
used AS (
    SELECT movie_id, rating, {sql.RATED_ON} AS rated_on
    FROM all_ratings WHERE user_id IS NOT NULL AND {sql.HAS_VALID_RATING} AND {sql.HAS_VALID_EPOCH})
SELECT versions.*, count(rating) AS rating_count, avg(rating) AS mean_rating
FROM versions LEFT JOIN used
    ON movie_id = id AND coalesce(valid_from <= rated_on, true) AND coalesce(rated_on < valid_to, true)
GROUP BY ALL"""

LOAD_AUDIT = """
SELECT row_no // 1000000 AS batch_no, count(*) AS rows_loaded, min(row_no) AS rows_before,
    max(row_no) + 1 AS rows_after,
    min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM (SELECT src_order, row_number() OVER (ORDER BY src_order) - 1 AS row_no FROM ratings) GROUP BY 1"""

UPSERT_CATALOG = f"""
WITH {_CURRENT_CATALOG_CTES}
SELECT * EXCLUDE (src_order),
    CASE WHEN id NOT IN (SELECT id FROM first_per_id) THEN 'inserted'
         WHEN id IN (SELECT id FROM exports) THEN 'updated' ELSE 'kept' END AS outcome
FROM current_rows"""

REFRESH_MOVIES = f"WITH {INFOBOX_CTES}, {_CURRENT_CATALOG_CTES}, {sql.build_movie_ctes('current_rows')} SELECT * FROM movies"

MERGE_RECRAWL = f"""
WITH {RECRAWL_CTE},
arrivals AS (
    SELECT row_number() OVER (ORDER BY origin, src_order, file_no, record_no) AS src_order, origin, record_json
    FROM (SELECT 'dump' AS origin, * FROM wiki_records UNION ALL BY NAME SELECT 'recrawl' AS origin, * FROM recrawl)),
{sql.build_infobox_ctes("arrivals")},
found AS (
    SELECT imdb_id, count(*) FILTER (origin = 'recrawl') AS recrawl_copies
    FROM verdicts JOIN arrivals USING (src_order) WHERE verdict = 'film' GROUP BY 1)
SELECT imdb_id, origin, url, title, recrawl_copies
FROM untyped JOIN arrivals USING (src_order) JOIN found USING (imdb_id)"""

MERGE_RATING_COUNTS = f"""
WITH {RATING_LINES_CTES}
SELECT movie_id, rating, count(user_id) AS rating_count, count(user_id) FILTER (is_good) AS added
FROM (FROM ratings UNION ALL BY NAME FROM rating_lines WHERE is_good)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""
