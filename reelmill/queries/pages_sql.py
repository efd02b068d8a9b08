"""DuckDB reference SQL for the queries on scraped pages."""

from reelmill.queries.shared_sql import ALT_TITLE_KEYS, INFOBOX_CTES, RECRAWL_CTE

CLEAN_WIKI = f"WITH {INFOBOX_CTES} SELECT * FROM infoboxes"

PREVIEW_RECORDS = """
WITH numbered AS (SELECT row_number() OVER (ORDER BY src_order) - 1 AS record_no, * FROM wiki_records)
SELECT 'head' AS section, * FROM numbered WHERE record_no < 5
UNION ALL SELECT 'middle', * FROM numbered WHERE record_no BETWEEN 3600 AND 3604
UNION ALL SELECT 'tail', * FROM numbered WHERE record_no >= (SELECT count(*) FROM numbered) - 5"""

KEY_CENSUS = f"""
WITH {INFOBOX_CTES}
SELECT field, row_number() OVER (ORDER BY field) AS place, count(*) AS record_count,
    count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'string') AS string_count,
    count(*) FILTER (kind = 'list') AS list_count,
    count(*) FILTER (kind IN ('number', 'boolean', 'object')) AS other_count, min(src_order) AS first_src_order
FROM cells GROUP BY field"""

KEY_DRIFT = f"""
WITH {INFOBOX_CTES}, {RECRAWL_CTE},
uses AS (
    SELECT field, false AS is_new FROM cells
    UNION ALL SELECT unnest(list_distinct(json_keys(record_json))), true FROM recrawl),
counts AS (SELECT field, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM uses GROUP BY 1),
totals AS (
    SELECT (SELECT greatest(count(*), 1) FROM wiki_records) AS olds,
        (SELECT greatest(count(*), 1) FROM recrawl) AS news)
SELECT counts.*, old_count / olds AS old_share, new_count / news AS new_share,
    CASE WHEN old_count = 0 THEN 'new' WHEN new_count = 0 THEN 'gone'
         WHEN 10 * abs(old_count * news - new_count * olds) > olds * news THEN 'shifted' ELSE 'stable' END AS status
FROM counts, totals"""

FILTER_FILM_RECORDS = f"WITH {INFOBOX_CTES} SELECT src_order, verdict FROM verdicts"

FILTER_KEY_PRESENCE = f"""
WITH {INFOBOX_CTES} SELECT src_order, record_json FROM wiki_records JOIN verdicts USING (src_order) WHERE verdict = 'film'"""

EXTRACT_ID = f"""
WITH {INFOBOX_CTES}
SELECT src_order, raw_text AS imdb_link, imdb_id
FROM cells JOIN verdicts USING (src_order) WHERE field = 'imdb_link' AND kind <> 'null'"""

DEDUP_KEEP_FIRST = f"""
WITH {INFOBOX_CTES} SELECT src_order, f.imdb_id, url, title, copies FROM firsts f JOIN untyped USING (src_order)"""

MERGE_ALIAS_KEYS = f"WITH {INFOBOX_CTES} SELECT src_order, field, source_key, items FROM merged WHERE strength IS NOT NULL"

ALIAS_CONFLICTS = f"""
WITH {INFOBOX_CTES}
SELECT src_order, lost.source_key AS lost_key, field, kept.source_key AS kept_key,
    lost.items AS lost_items, kept.items AS kept_items
FROM spelled lost JOIN merged kept USING (src_order, field)
WHERE lost.kind <> 'null' AND lost.items IS DISTINCT FROM kept.items"""

FOLD_KEYS_TO_MAP = f"""
WITH {INFOBOX_CTES}, keyed AS (SELECT src_order, list_sort(list_distinct(json_keys(record))) AS found FROM objects)
SELECT src_order, nullif(list_filter(found, lambda k: k IN {ALT_TITLE_KEYS}), []) AS folded_keys,
    list_filter(found, lambda k: k NOT IN {ALT_TITLE_KEYS}) AS other_keys
FROM wiki_records LEFT JOIN keyed USING (src_order)"""

FOLD_ALT_TITLES = f"""
WITH {INFOBOX_CTES}
SELECT src_order, field AS alt_key, items,
    (count(*) FILTER (field IN {ALT_TITLE_KEYS}) OVER page)::INTEGER AS folded_keys,
    (count(*) FILTER (field NOT IN {ALT_TITLE_KEYS}) OVER page)::INTEGER AS other_keys
FROM cells WINDOW page AS (PARTITION BY src_order) QUALIFY field IN {ALT_TITLE_KEYS}"""

MAP_RECORDS = f"WITH {INFOBOX_CTES} SELECT src_order, field, items FROM merged WHERE field NOT IN {ALT_TITLE_KEYS}"

RECORDS_TO_TABLE = f"WITH {INFOBOX_CTES} SELECT src_order, field, items FROM cells WHERE kind <> 'null'"

DROP_SPARSE_COLUMNS = f"""
WITH {INFOBOX_CTES},
film_cells AS (SELECT merged.* FROM merged JOIN firsts USING (src_order)),
usage AS (
    SELECT field, count(items) AS filled FROM film_cells
    WHERE field NOT IN {ALT_TITLE_KEYS} AND field NOT IN ('imdb_id', 'alt_titles') GROUP BY field
    UNION ALL SELECT 'alt_titles', count(DISTINCT src_order) FROM film_cells WHERE field IN {ALT_TITLE_KEYS}
    UNION ALL SELECT 'imdb_id', count(imdb_id) FROM firsts)
SELECT field, n - filled AS null_count, n AS row_count, (n - filled) * 10 < n * 9 AS kept
FROM usage, (SELECT count(*) AS n FROM firsts)"""

FILTER_BY_VALUE_TYPE = f"""
WITH {INFOBOX_CTES} SELECT src_order, field, kind, value_json FROM cells WHERE kind IN ('number', 'boolean', 'object')"""

NON_STRING_CELLS = f"""
WITH {INFOBOX_CTES}
SELECT src_order, field, kind, len(items)::INTEGER AS item_count, raw_text AS joined_text FROM cells
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind NOT IN ('null', 'string')"""

VALUE_COUNTS_LISTS = f"""
WITH {INFOBOX_CTES}
SELECT coalesce(c.value_json, 'null') AS value_json, count(*) AS record_count
FROM wiki_records LEFT JOIN (SELECT * FROM cells WHERE field = 'Language') c USING (src_order) GROUP BY 1"""
