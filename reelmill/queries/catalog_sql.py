"""DuckDB SQL equivalents of the catalog jobs."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import CATALOG_CTE, CATALOG_TYPES

_CORRUPT = "(adult IS NULL OR adult NOT IN ('True', 'False'))"

CLEAN_CATALOG = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

CORRUPT_CATALOG_ROWS = f"SELECT * FROM catalog_rows WHERE {_CORRUPT}"

REPAIR_SPLIT_ROWS = """
SELECT a.src_order, b.src_order AS continued_in, a.adult, a.belongs_to_collection, a.budget, a.genres, a.id, a.imdb_id,
    a.original_language, a.original_title, concat_ws(chr(10), a.overview, b.adult) AS overview,
    b.belongs_to_collection AS popularity, b.budget AS production_companies, b.genres AS production_countries,
    b.id AS release_date, b.imdb_id AS revenue, b.original_language AS runtime, b.original_title AS spoken_languages,
    b.overview AS tagline, b.popularity AS title, b.production_companies AS video,
    b.production_countries AS vote_average, b.release_date AS vote_count
FROM (SELECT *, lead(src_order) OVER (ORDER BY src_order) AS next_order FROM catalog_rows) a
JOIN catalog_rows b ON b.src_order = a.next_order
WHERE a.overview IS NOT NULL
    AND coalesce(a.popularity, a.production_companies, a.production_countries, a.release_date, a.revenue, a.runtime,
        a.spoken_languages, a.tagline, a.title, a.video, a.vote_average, a.vote_count) IS NULL
    AND coalesce(b.revenue, b.runtime, b.spoken_languages, b.tagline, b.title, b.video, b.vote_average,
        b.vote_count) IS NULL
    AND (b.overview IS NULL
        OR coalesce(b.popularity, b.production_companies, b.production_countries, b.release_date) IS NOT NULL)"""

FILTER_OUT_OF_DOMAIN = f"SELECT * FROM catalog_updates WHERE {_CORRUPT}"

FILTER_EQUALS = "SELECT * FROM catalog_rows WHERE adult = 'False'"

CATALOG_CAST_FAILURES = " UNION ALL ".join(
    f"""SELECT src_order, '{name}' AS field, {name} AS raw_text,
        if(trim({name}, ' ') <> '', 'unreadable', 'missing') AS problem,
        field IN ('budget', 'id', 'popularity', 'release_date') AS is_fatal
    FROM catalog_rows
    WHERE adult = 'False' AND {cast_fn(name)} IS NULL AND (problem = 'unreadable' OR field = 'budget')"""
    for name, cast_fn in CATALOG_TYPES.items()
)

REJECTED_CATALOG_ROWS = f"""
SELECT src_order, id, title, 'corrupt adult flag' AS reason FROM catalog_rows WHERE {_CORRUPT}
UNION ALL SELECT src_order, id, title, string_agg(field || ' ' || problem, ', ' ORDER BY field)
FROM catalog_rows JOIN ({CATALOG_CAST_FAILURES}) USING (src_order) WHERE is_fatal GROUP BY ALL"""

_NUMBERS = ("budget", "popularity", "revenue", "runtime", "vote_average", "vote_count")
CAST_LENIENT = f"SELECT src_order, {', '.join(f'{sql.decimal(name)} AS {name}' for name in _NUMBERS)} FROM catalog_rows"

CAST_STRICT = f"""
SELECT src_order, {sql.decimal("vote_average")} AS vote_average FROM catalog_rows WHERE adult = 'False'"""

FLAG_TO_BOOLEAN = """
SELECT src_order, coalesce(adult = 'True', false) AS adult, coalesce(video = 'True', false) AS video
FROM catalog_rows"""

PARSE_DATE = f"""
SELECT src_order, release_date AS raw_text, {sql.iso_date('release_date')} AS release_date FROM catalog_rows"""

VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST) AS place,
        {name} AS raw_text, count(*) AS row_count FROM catalog_rows GROUP BY {name}"""
    for name in ("adult", "video", "original_language")
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, {name} AS key_text, count(*) AS row_count,
        count(DISTINCT list_value(*COLUMNS(* EXCLUDE (src_order)))) AS version_count,
        min(src_order) AS first_src_order, max(src_order) AS last_src_order
    FROM catalog_rows WHERE adult = 'False' AND {name} IS NOT NULL GROUP BY {name} HAVING count(*) > 1"""
    for name in ("id", "imdb_id")
)

CATALOG_CHANGE_LOG = """
WITH versions AS (
    SELECT * FROM catalog_updates WHERE adult = 'False' AND id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM catalog_rows WHERE adult = 'False' AND id IS NOT NULL
    QUALIFY src_order = min(src_order) OVER (PARTITION BY id))
""" + " UNION ALL ".join(
    f"""SELECT src_order, '{name}' AS field, id, export_date, lag({name}) OVER {name}_history AS old_value,
        {name} AS new_value
    FROM versions WINDOW {name}_history AS (PARTITION BY id ORDER BY export_date NULLS FIRST, src_order)
    QUALIFY row_number() OVER {name}_history > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in ("title", "budget", "revenue", "runtime", "release_date")
)
