"""Brute-force DuckDB SQL equivalents of the linking jobs that have exact results."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import CATALOG_CTE, CREDITS_CTES, HAS_IDS, INFOBOX_CTES


def _trigrams(title_col: str) -> str:
    normalized = rf"regexp_replace(lower({title_col}), '[^\p{{L}}0-9]', '', 'g')"
    return f"list_transform([{normalized}], lambda t: list_distinct([substr(t, i, 3) FOR i IN range(1, length(t) - 1)]))[1]"


FUZZY_TITLE_LINKS = f"""
WITH {INFOBOX_CTES}, {CATALOG_CTE},
unlinked AS (
    SELECT src_order, any_value(raw_text) FILTER (field = 'title' AND kind = 'string') AS title,
        any_value({sql.whole("value_json")}) FILTER (field = 'year') AS page_year
    FROM cells JOIN verdicts USING (src_order) WHERE imdb_id IS NULL AND verdict <> 'no_director'
    GROUP BY src_order HAVING count(*) FILTER (field = 'No. of episodes') = 0)
SELECT p.src_order AS src_order_wiki, c.src_order AS src_order_kaggle,
    len(list_intersect(p.grams, c.grams)) / nullif(len(list_distinct(p.grams || c.grams)), 0) AS similarity
FROM (SELECT *, {_trigrams("title")} AS grams FROM unlinked) p
JOIN (SELECT src_order, year(release_date) AS film_year, {_trigrams("title")} AS grams FROM catalog) c
    ON page_year BETWEEN film_year - 1 AND film_year + 1
WHERE similarity >= 0.7"""

FILM_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {INFOBOX_CTES},
members AS (
    SELECT {{'source': 'wiki', 'src_order': src_order}} AS member FROM wiki_records
    UNION ALL SELECT {{'source': 'catalog', 'src_order': src_order}} FROM catalog_rows),
claims AS MATERIALIZED (
    SELECT {{'source': source, 'src_order': src_order}} AS member, claim FROM (
        SELECT 'wiki' AS source, src_order, 't' || imdb_id AS claim FROM verdicts
        UNION ALL SELECT 'wiki', src_order, 'u' || raw_text
        FROM cells WHERE field = 'url' AND kind = 'string' AND raw_text <> ''
        UNION ALL SELECT 'catalog', src_order, 't' || imdb_id
        FROM catalog_rows WHERE regexp_full_match(imdb_id, 'tt[0-9]{{7}}')
        UNION ALL SELECT 'catalog', src_order, 'n' || id FROM catalog_rows WHERE regexp_full_match(id, '[0-9]+'))),
linked AS MATERIALIZED (SELECT DISTINCT a.member AS one, b.member AS other FROM claims a JOIN claims b USING (claim)),
reached(member, other) AS (
    SELECT member, member FROM members
    UNION SELECT r.member, l.other FROM reached r JOIN linked l ON l.one = r.other)
SELECT member.source AS source, member.src_order AS src_order, min(other).source AS root_source,
    min(other).src_order AS root_order, count(*) AS cluster_size
FROM reached GROUP BY member"""

SIMILAR_FILMS = f"""
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {HAS_IDS} AND rating IN (4.0, 4.5, 5.0))),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared_fans,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING count(*) >= 3)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id))::INTEGER AS place,
    similar_id, shared_fans, similarity
FROM pairs QUALIFY place <= 10"""

RANK_PEOPLE = f"""
WITH RECURSIVE {CREDITS_CTES},
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree FROM (
        SELECT 'p' || person AS node, 'f' || imdb_id AS other FROM credits
        UNION SELECT 'f' || imdb_id, 'p' || person FROM credits)),
scores(iteration, node, edge_count, score) AS (
    SELECT DISTINCT 0, node, degree, 1::DOUBLE FROM edges
    UNION ALL
    SELECT iteration + 1, other, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node) WHERE iteration < 20 GROUP BY iteration, other)
SELECT node[2:] AS person, edge_count AS film_count, score FROM scores WHERE iteration = 20 AND node[1] = 'p'"""
