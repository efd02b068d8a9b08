"""DuckDB reference SQL for debiased film scores, the only prediction query with an exact definition."""

from reelmill.queries.shared_sql import MEAN_RATINGS_CTES

_BIAS_UPDATE_CTES = ", ".join(
    f"""
    films_{step} AS MATERIALIZED (
        SELECT movie_id, sum(surplus - shift) / (count(*) + 10) AS shift
        FROM centred JOIN users_{step - 1} USING (user_id) GROUP BY 1),
    users_{step} AS MATERIALIZED (
        SELECT user_id, sum(surplus - shift) / (count(*) + 5) AS shift
        FROM centred JOIN films_{step} USING (movie_id) GROUP BY 1)"""
    for step in range(1, 11)
)

DEBIASED_FILM_SCORES = f"""
WITH {MEAN_RATINGS_CTES},
centred AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS surplus FROM valid),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM valid), {_BIAS_UPDATE_CTES}
SELECT means.*, (SELECT avg(rating) FROM valid) + shift AS score FROM means JOIN films_10 USING (movie_id)"""
