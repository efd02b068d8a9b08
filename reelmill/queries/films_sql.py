"""DuckDB SQL equivalents of the film table and film report jobs."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.ratings_sql import PIVOT_RATING_COUNTS
from reelmill.queries.shared_sql import (
    CATALOG_CTE,
    CREDITS_CTES,
    FIRST_PER_ID_CTE,
    MEAN_RATINGS_CTES,
    MOVIES_CTES,
    INFOBOX_CTES,
)

BUILD_MOVIES = f"WITH {MOVIES_CTES} SELECT * FROM movies"

MOVIES_WITH_RATINGS = f"""
WITH {MOVIES_CTES} SELECT * EXCLUDE (movie_id) FROM movies LEFT JOIN ({PIVOT_RATING_COUNTS}) ON movie_id = kaggle_id"""

JOIN_LEFT_ENRICH = f"""
WITH {CATALOG_CTE}
SELECT * FROM (SELECT id AS movie_id, src_order, title FROM catalog)
    LEFT JOIN ({PIVOT_RATING_COUNTS}) USING (movie_id)"""

SELECT_COLUMNS = f"WITH {MOVIES_CTES} SELECT kaggle_id, imdb_id, title, wikipedia_url, imdb_link FROM movies"

RENAME_COLUMNS = f"""
WITH {MOVIES_CTES}
SELECT id AS kaggle_id, url AS wikipedia_url, title_kaggle AS title, budget_kaggle AS budget,
    release_date_kaggle AS release_date, production_companies_kaggle AS production_companies
FROM joined"""

DROP_COLUMNS = f"WITH {INFOBOX_CTES} SELECT * EXCLUDE (title, release_date, languages, production_companies) FROM infoboxes"

DERIVE_COLUMN = f"""
WITH {MOVIES_CTES}
SELECT imdb_id, kaggle_id, year(release_date)::INTEGER AS release_year, len(starring)::INTEGER AS cast_size,
    revenue / nullif(budget, 0) AS return_on_budget
FROM movies"""

FILM_CREDITS = f"WITH {CREDITS_CTES} SELECT * FROM credits"

TOP_FILMS_PER_GENRE = f"""
WITH {MOVIES_CTES}, {MEAN_RATINGS_CTES}, genres AS (SELECT DISTINCT kaggle_id, unnest({sql.names("genres")}) AS genre FROM movies)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, rating_count DESC, kaggle_id))::INTEGER
    AS place,
    kaggle_id, rating_count, mean_rating
FROM genres JOIN means ON movie_id = kaggle_id WHERE rating_count >= 50 QUALIFY place <= 10"""

GENRE_YEAR_SUMMARY = f"""
WITH {MOVIES_CTES},
films AS (
    SELECT {sql.names("genres")} AS listed, year(release_date)::INTEGER AS y, budget, revenue,
        budget > 0 AND revenue > 0 AS priced
    FROM movies WHERE release_date IS NOT NULL AND len(listed) > 0),
members AS (
    SELECT 'genre_year' AS grain, unnest(listed) AS genre, y AS release_year, * FROM films
    UNION ALL SELECT 'genre', unnest(listed), NULL, * FROM films
    UNION ALL SELECT 'year', NULL, y, * FROM films
    UNION ALL SELECT 'all', NULL, NULL, * FROM films)
SELECT grain, genre, release_year, count(*) AS film_count, count(*) FILTER (priced) AS priced_count,
    sum(budget) FILTER (priced) AS total_budget, sum(revenue) FILTER (priced) AS total_revenue,
    median(CASE WHEN priced THEN revenue / budget END) AS median_return
FROM members GROUP BY ALL"""

DIRECTOR_TRACK_RECORD = f"""
WITH {CREDITS_CTES},
directed AS (
    SELECT imdb_id, person AS director, min(release_date) AS release_date, max(revenue) AS revenue
    FROM movies JOIN credits USING (imdb_id) WHERE credit = 'director' GROUP BY 1, 2 HAVING count(release_date) > 0)
SELECT f.imdb_id, f.director, f.release_date, count(e.imdb_id) AS prior_films,
    avg(e.revenue) FILTER (e.revenue > 0) AS prior_mean_revenue,
    (f.release_date - max(e.release_date))::INTEGER AS days_since_last
FROM directed f LEFT JOIN directed e ON e.director = f.director AND e.release_date < f.release_date GROUP BY 1, 2, 3"""

VOTE_AGREEMENT = f"""
WITH {CATALOG_CTE}, {FIRST_PER_ID_CTE}, {MEAN_RATINGS_CTES}
SELECT (year(release_date) // 10 * 10)::INTEGER AS decade, count(*) AS film_count, avg(vote_average) AS mean_vote,
    avg(2 * mean_rating) AS mean_user_score, {sql.pearson("vote_average", "mean_rating")} AS correlation
FROM first_per_id JOIN means ON movie_id = id
WHERE release_date IS NOT NULL AND vote_average IS NOT NULL AND vote_count >= 10 AND rating_count >= 10 GROUP BY 1"""
