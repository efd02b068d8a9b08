"""DuckDB reference SQL for the queries on the rating log."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import (
    HAS_VALID_EPOCH,
    FILM_GENRES_CTES,
    HAS_IDS,
    HAS_VALID_RATING,
    RATED_AT,
    RATED_ON,
    STAR_COUNTS,
    VALID_RATINGS_CTE,
)

HEAD_ROWS = "SELECT * FROM ratings ORDER BY src_order LIMIT 5"

SLICE_ROWS = """
SELECT row_number() OVER (ORDER BY src_order) - 1 AS row_no, * FROM ratings ORDER BY src_order DESC LIMIT 1000"""

EPOCH_TO_TIMESTAMP = (
    f"SELECT src_order, user_id, movie_id, rating, {RATED_AT} AS rated_at FROM ratings"
)

GROUP_COUNT = """
SELECT movie_id, rating, count(user_id) AS rating_count FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""

PIVOT_RATING_COUNTS = f"""
SELECT movie_id, {STAR_COUNTS} FROM ratings WHERE movie_id IS NOT NULL AND {HAS_VALID_RATING} GROUP BY 1"""

_WEEKDAYS = ", ".join(
    f"sum((user_id IS NOT NULL)::INTEGER) FILTER (isodow({RATED_ON}) = {day + 1})::BIGINT AS weekday_{day}"
    for day in range(7)
)
PREFIX_COLUMNS = f"SELECT movie_id, {_WEEKDAYS} FROM ratings WHERE movie_id IS NOT NULL AND {HAS_VALID_EPOCH} GROUP BY 1"

FILM_RATING_STATS = f"""
WITH {VALID_RATINGS_CTE} SELECT movie_id, count(*) AS rating_count, {sql.summary('rating')} FROM valid GROUP BY 1"""

DESCRIBE_RATINGS = f"SELECT count(*) AS rating_count, {sql.summary('rating')} FROM ratings WHERE isfinite(rating)"

RATING_HISTOGRAM = sql.ten_bin_histogram(
    "SELECT rating AS x FROM ratings WHERE isfinite(rating)", "rating_count"
)

_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_time": "rated_epoch IS NULL",
    "off_scale": f"NOT {HAS_VALID_RATING}",
    "bad_time": f"NOT {HAS_VALID_EPOCH}",
    "repeated_row": "src_order > first_copy",
    "repeated_pair": f"{HAS_IDS} AND src_order > first_of_pair",
    "unknown_movie": "movie_id IS NOT NULL AND known_id IS NULL",
}
VALIDATE_RATINGS = f"""
WITH checked AS (
    SELECT *, min(src_order) OVER (PARTITION BY user_id, movie_id, rating, rated_epoch) AS first_copy,
        min(src_order) OVER (PARTITION BY user_id, movie_id) AS first_of_pair
    FROM ratings LEFT JOIN (SELECT DISTINCT {sql.whole("id")} AS known_id FROM catalog_rows) ON known_id = movie_id)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) FILTER ({failure_condition}) AS failed, count(*) AS row_count FROM checked"
    for name, failure_condition in _CHECKS.items()
)

LATEST_RATINGS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_epoch, count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
FROM valid WHERE {HAS_VALID_EPOCH}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, src_order DESC) = 1"""

RATING_BURSTS = f"""
WITH days AS (
    SELECT movie_id, {RATED_ON} AS rated_on, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM ratings WHERE movie_id IS NOT NULL AND {HAS_VALID_RATING} AND {HAS_VALID_EPOCH} GROUP BY ALL)
SELECT d.movie_id, d.rated_on, d.rating_count, coalesce(sum(p.rating_count), 0)::BIGINT AS prior_count, d.mean_rating
FROM days d LEFT JOIN days p ON p.movie_id = d.movie_id AND d.rated_on - p.rated_on BETWEEN 1 AND 30
WHERE d.rating_count >= 20 GROUP BY ALL HAVING 3 * d.rating_count >= prior_count"""

MONTHLY_TRENDING_FILMS = f"""
WITH months AS (
    SELECT movie_id, date_trunc('month', {RATED_ON})::DATE AS month_start, count(DISTINCT user_id) AS raters
    FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_EPOCH} GROUP BY ALL),
gains AS (
    SELECT m.*, coalesce(p.raters, 0) AS previous_raters, m.raters - previous_raters AS gain
    FROM months m LEFT JOIN months p ON p.movie_id = m.movie_id AND p.month_start + INTERVAL 1 MONTH = m.month_start)
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY gain DESC, movie_id))::INTEGER AS place,
    movie_id, raters, previous_raters, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10"""

USER_RATING_PROFILES = f"""
WITH {VALID_RATINGS_CTE}, {FILM_GENRES_CTES},
activity AS (
    SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS film_count, avg(rating) AS mean_rating
    FROM valid GROUP BY 1),
favourites AS (
    SELECT user_id, genre AS top_genre, count(*) AS top_genre_count FROM valid JOIN film_genres USING (movie_id)
    GROUP BY user_id, genre QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
SELECT * FROM activity LEFT JOIN favourites USING (user_id)"""
