"""DuckDB SQL equivalents of the source comparison jobs."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import (
    CATALOG_CTE,
    DATE_CONFLICT,
    MOVIES_CTES,
    INFOBOX_CTES,
)

_TITLES_AND_DATES = (
    "imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle"
)
_ZERO_FILLED_COLUMNS = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in (
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
    )
)
_MEASURES = f"""{MOVIES_CTES},
measures AS (
    SELECT *, 'runtime' AS measure, running_time AS w, runtime AS c, 10 AS width FROM joined
    UNION ALL SELECT *, 'budget', budget_wiki, budget_kaggle, 10000000 FROM joined
    UNION ALL SELECT *, 'revenue', box_office, revenue, 50000000 FROM joined)"""

JOIN_INNER_SUFFIXED = f"WITH {MOVIES_CTES} SELECT * FROM joined"

JOIN_SOURCES = f"""
WITH {MOVIES_CTES}
SELECT src_order_kaggle, src_order_wiki, imdb_id, id, title_wiki, title_kaggle, running_time, runtime, budget_wiki,
    budget_kaggle, box_office, revenue, release_date_wiki, release_date_kaggle, languages, original_language,
    production_companies_wiki, production_companies_kaggle
FROM joined"""

JOIN_COVERAGE = f"""
WITH {INFOBOX_CTES}, {CATALOG_CTE}
SELECT imdb_id, count(DISTINCT w.src_order) AS wiki_count, count(c.src_order) AS catalog_count,
    CASE WHEN catalog_count = 0 THEN 'wiki_only' WHEN wiki_count = 0 THEN 'catalog_only'
         WHEN catalog_count = 1 THEN 'matched' ELSE 'multiplied' END AS status
FROM infoboxes w FULL JOIN catalog c USING (imdb_id) WHERE imdb_id IS NOT NULL GROUP BY 1"""

FIND_DATE_CONFLICTS = f"""
WITH {MOVIES_CTES}
SELECT src_order_kaggle, {_TITLES_AND_DATES}, (release_date_wiki - release_date_kaggle)::INTEGER AS gap_days
FROM joined WHERE {DATE_CONFLICT}"""

DROP_DATE_CONFLICTS = f"""
WITH {MOVIES_CTES} SELECT src_order_kaggle, {_TITLES_AND_DATES} FROM joined WHERE NOT {DATE_CONFLICT}"""

TITLE_MISMATCHES = f"""
WITH {MOVIES_CTES}
SELECT src_order_kaggle, imdb_id, title_wiki, title_kaggle FROM joined WHERE (title_wiki = title_kaggle) IS NOT TRUE"""

FILTER_MISMATCH = f"""
WITH {MOVIES_CTES}
SELECT src_order_kaggle, imdb_id, release_date_wiki, release_date_kaggle
FROM joined WHERE (release_date_wiki = release_date_kaggle) IS NOT TRUE"""

MISSING_AFTER_JOIN = f"""
WITH {MOVIES_CTES}
SELECT src_order_kaggle, 'no_catalog_title' AS problem, {_TITLES_AND_DATES}
FROM joined WHERE coalesce(title_kaggle, '') = ''
UNION ALL SELECT src_order_kaggle, 'no_wiki_date', {_TITLES_AND_DATES} FROM joined WHERE release_date_wiki IS NULL"""

FILTER_MISSING = f"""
WITH {CATALOG_CTE} SELECT src_order, id, imdb_id, title, original_title FROM catalog WHERE coalesce(title, '') = ''"""

FILTER_NOT_NULL = f"""
WITH {INFOBOX_CTES}
SELECT src_order, imdb_id, budget, box_office FROM infoboxes WHERE budget IS NOT NULL AND box_office IS NOT NULL"""

FILL_NULLS = f"WITH {MOVIES_CTES} SELECT src_order_kaggle, imdb_id, {_ZERO_FILLED_COLUMNS} FROM joined"

FILTER_THRESHOLD = f"""
WITH {MOVIES_CTES} SELECT src_order_kaggle, imdb_id, title_kaggle, {_ZERO_FILLED_COLUMNS} FROM joined WHERE joined.box_office < 1e9"""

BOX_OFFICE_UNDER_BILLION = f"""
SELECT src_order_kaggle, imdb_id, title_kaggle, box_office, revenue FROM ({FILTER_THRESHOLD})"""

FILL_ZERO_FROM_FALLBACK = f"""
WITH {_MEASURES}
SELECT src_order_kaggle, measure, imdb_id, c AS catalog_value, w AS wiki_value, if(c = 0, w, c) AS final_value,
    CASE WHEN final_value IS NULL THEN 'none' WHEN c = 0 THEN 'wiki' ELSE 'catalog' END AS origin
FROM measures WHERE NOT {DATE_CONFLICT}"""

AMOUNTS_IN_MILLIONS = f"""
WITH {_MEASURES}
SELECT src_order_kaggle, imdb_id, measure, c AS catalog_value, w AS wiki_value, c * 1e6 AS corrected_value
FROM measures WHERE NOT {DATE_CONFLICT} AND measure <> 'runtime' AND c > 0 AND w BETWEEN c * 5e5 AND c * 2e6"""

SOURCE_AGREEMENT = f"""
WITH {_MEASURES},
known AS (
    SELECT measure, nullif(w, 0) AS w, nullif(c, 0) AS c, true AS is_pair FROM measures
    UNION ALL SELECT 'release_date', release_date_wiki - DATE '1970-01-01', release_date_kaggle - DATE '1970-01-01',
        true
    FROM joined)
SELECT measure, count(is_pair) - count(w) AS wiki_unknown, count(is_pair) - count(c) AS catalog_unknown,
    count(*) FILTER (abs(w - c) < 0.5) AS equal_count, count(*) FILTER (abs(w - c) >= 0.5) AS different_count,
    avg(if(abs(w - c) < 0.5, 0, abs(w - c))) AS mean_gap, {sql.pearson("w", "c")} AS correlation
FROM (VALUES ('runtime'), ('budget'), ('revenue'), ('release_date')) AS t(measure) LEFT JOIN known USING (measure)
GROUP BY measure"""

SOURCE_SCATTER_GRID = f"""
WITH {_MEASURES},
points AS (
    SELECT measure, coalesce(w, 0) AS w, coalesce(c, 0) AS c, width FROM measures
    UNION ALL SELECT 'release_year', year(release_date_wiki), year(release_date_kaggle), 5 FROM joined)
SELECT measure, floor(round(w) / width) * width AS wiki_from, floor(round(c) / width) * width AS catalog_from,
    count(*) AS pair_count
FROM points WHERE w IS NOT NULL AND c IS NOT NULL GROUP BY ALL"""

_AS_SET = "list_sort(list_distinct([nullif(lower(trim(entry, ' ')), '') FOR entry IN coalesce({}, [])]))"
LIST_FIELD_AGREEMENT = f"""
WITH {MOVIES_CTES},
lists AS (
    SELECT 'languages' AS field, languages AS w, {sql.names("spoken_languages")} AS c FROM joined
    UNION ALL SELECT 'companies', production_companies_wiki, {sql.names("production_companies_kaggle")} FROM joined)
SELECT field,
    CASE WHEN w = [] AND c = [] THEN 'both_empty' WHEN w = [] THEN 'wiki_empty' WHEN c = [] THEN 'catalog_empty'
         WHEN w = c THEN 'same' WHEN list_has_any(w, c) THEN 'overlap' ELSE 'disjoint' END AS relation,
    count(*) AS pair_count
FROM (SELECT field, {_AS_SET.format("w")} AS w, {_AS_SET.format("c")} AS c FROM lists) GROUP BY ALL"""
