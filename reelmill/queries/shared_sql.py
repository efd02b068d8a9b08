"""Shared SQL fragments for the DuckDB reference queries that the tests compare job results against.

The rules are implemented independently of the Spark code, so a bug in either shows up as a mismatch.
DuckDB's regular expressions don't support lookahead, so some rules use a different approach.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
DATE_PATTERNS = (
    rf"(?:{MONTHS}){WHITESPACE_PATTERN}[123]\d,{WHITESPACE_PATTERN}\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"(?:{MONTHS}){WHITESPACE_PATTERN}\d{{4}}",
    r"\d{4}",
)
DURATION_PATTERN = rf"(\d+){WHITESPACE_PATTERN}*ho?u?r?s?{WHITESPACE_PATTERN}*(\d*)|(\d+){WHITESPACE_PATTERN}*m"
# Both amount patterns apply to text in which mark_units has replaced the space before a unit.
SCALED_AMOUNT_PATTERN = (
    rf"\${WHITESPACE_PATTERN}*\d+\.?\d*{WHITESPACE_PATTERN}*\x01?[mb]illi?on"
)
GROUPED_AMOUNT_PATTERN = (
    rf"(\${WHITESPACE_PATTERN}*\d{{1,3}}(?:[,.]\d{{3}})+)(?:[^\x01]|$)"
)

HAS_VALID_RATING = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
HAS_VALID_EPOCH = "rated_epoch BETWEEN 1 AND 4102444799"
HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"
RATED_ON = "(DATE '1970-01-01' + (rated_epoch // 86400)::INTEGER)"
RATED_AT = "CASE WHEN rated_epoch BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(rated_epoch * 1000000) END"
DATE_CONFLICT = "coalesce(release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01', false)"
ALT_TITLE_KEYS = """('Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'McCune–Reischauer', 'Original title', 'Polish',
    'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')"""
CREDIT_COLUMNS = (
    "producers, director, starring, cinematography, editors, writers, composers"
)
STAR_COUNTS = ", ".join(
    f'sum((user_id IS NOT NULL)::INTEGER) FILTER (rating = {half_stars / 2})::BIGINT AS "rating_{half_stars / 2}"'
    for half_stars in range(1, 11)
)


def first_match(text: str, pattern: str, group: int = 0) -> str:
    """Return SQL that extracts a capture group from the first match, or null if the group is empty."""
    return f"nullif(regexp_extract({text}, '{pattern}', {group}), '')"


def names(text: str) -> str:
    """Return SQL that extracts the distinct names from a serialized catalog list."""
    return f"list_distinct(regexp_extract_all({text}, '''name'': ''([^'']*)''', 1))"


def collapse_money_ranges(text: str) -> str:
    """Return SQL that collapses dollar ranges to their upper bound."""
    return rf"regexp_replace({text}, '\$.*[-—–]([^a-z]|$)', '$\1', 'g')"


def mark_units(text: str) -> str:
    """Return SQL that replaces the whitespace before "million" or "billion" with a control character."""
    return rf"regexp_replace({text}, '(?i){WHITESPACE_PATTERN}([mb]illion)', chr(1) || '\1', 'g')"


def dollars(text: str) -> str:
    """Return SQL that parses a dollar amount. Ranges in ``text`` must already be collapsed."""
    match_expr = f"regexp_extract({mark_units(text)}, '(?i)({SCALED_AMOUNT_PATTERN})|{GROUPED_AMOUNT_PATTERN}', ['scaled', 'grouped'])"
    return f"""list_transform([{match_expr}], lambda amount:
        try_cast(regexp_replace(amount.scaled || amount.grouped, '[^0-9.]', '', 'g') AS DOUBLE)
        * CASE WHEN amount.scaled ILIKE '%m%' THEN 1e6 WHEN amount.scaled <> '' THEN 1e9 ELSE 1 END)[1]"""


def strip_citations(text: str) -> str:
    """Return SQL that removes citation markers from a budget string."""
    return rf"regexp_replace({text}, '\[\d+\]s*', '', 'g')"


def extract_date(text: str) -> str:
    """Return SQL that parses the first date in ``text``."""
    return rf"""list_transform([{first_match(text, "|".join(DATE_PATTERNS))}], lambda found: try(make_date(
        nullif(regexp_extract(found, '\d{{4}}')::INTEGER, 0),
        CASE WHEN length(found) = 4 THEN 1 WHEN found < 'A' THEN found[6:7]::INTEGER
             ELSE list_position(string_split('{MONTHS}', '|'), regexp_extract(found, '[A-Za-z]+')) END,
        CASE WHEN length(found) = 4 THEN 1 WHEN found < 'A' THEN found[9:10]::INTEGER
             ELSE coalesce(try_cast(regexp_extract(found, '(\d\d),', 1) AS INTEGER), 1) END)))[1]"""


def extract_minutes(text: str) -> str:
    """Return SQL that converts the first duration in ``text`` to minutes."""
    hours, minutes, minutes_only = (
        f"('0' || regexp_extract({text}, '{DURATION_PATTERN}', {group}))::DOUBLE"
        for group in (1, 2, 3)
    )
    return f"CASE WHEN {minutes_only} <> 0 THEN {minutes_only} ELSE 60 * {hours} + {minutes} END"


def whole(text: str) -> str:
    """Return SQL that parses ``text`` as an integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"


def decimal(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def iso_date(text: str) -> str:
    """Return SQL that parses ``text`` as an ISO date, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d *') AND NOT contains({text}, '0000')
        THEN try_cast({text} AS DATE) END"""


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either column is constant."""
    variance_checks = [
        f"count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1" for a, b in ((x, y), (y, x))
    ]
    return f"CASE WHEN {' AND '.join(variance_checks)} THEN corr({x}, {y}) END"


def summary(column: str) -> str:
    """Return SQL aggregates for the mean, sample standard deviation, minimum, quartiles and maximum."""
    quartiles = ", ".join(
        f"quantile_cont({column}, {percentile / 100}) AS p{percentile}"
        for percentile in (25, 50, 75)
    )
    return f"""avg({column}) AS mean, stddev_samp({column}) AS std,
        min({column}) AS lowest, {quartiles}, max({column}) AS highest"""


def ten_bin_histogram(source_query: str, count_alias: str) -> str:
    """Build a query for a ten-bin, equal-width histogram of column ``x`` in ``source_query``."""
    return f"""
        WITH xs AS ({source_query}),
        extent AS (SELECT min(x) - pad AS lo, max(x) + pad AS hi
                   FROM xs, (SELECT if(min(x) = max(x), 0.5, 0) AS pad FROM xs) GROUP BY pad),
        bins AS (SELECT k::INTEGER AS bin_no, lo + (k - 1) * (hi - lo) / 10 AS lower_edge,
                        lo + k * (hi - lo) / 10 AS upper_edge FROM extent, range(1, 11) AS t(k))
        SELECT bin_no, lower_edge, upper_edge, count(x) AS {count_alias}
        FROM bins LEFT JOIN xs ON x >= lower_edge AND (x < upper_edge OR bin_no = 10) GROUP BY ALL"""


def build_infobox_ctes(pages_table: str = "wiki_records") -> str:
    """Build the CTEs that parse, filter and deduplicate raw pages into cleaned infoboxes."""
    text_fields = {
        "url": "url",
        "title": "title",
        "imdb_link": "imdb_link",
        "box_office": "Box office",
        "budget": "Budget",
        "release_date": "Release date",
        "running_time": "Running time",
    }
    array_fields = {
        "languages": "Language",
        "country": "Country",
        "production_companies": "Production company(s)",
        "distributor": "Distributor",
        "producers": "Producer(s)",
        "director": "Director",
        "starring": "Starring",
        "cinematography": "Cinematography",
        "editors": "Editor(s)",
        "writers": "Writer(s)",
        "composers": "Composer(s)",
        "based_on": "Based on",
    }
    pivot_exprs = [
        f"any_value(raw_text) FILTER (field = '{key}') AS {name}"
        for name, key in text_fields.items()
    ]
    pivot_exprs += [
        f"any_value(items) FILTER (field = '{key}') AS {name}"
        for name, key in array_fields.items()
    ]
    return rf"""
    spellings AS (
        SELECT field, unnest(list_append(others, field)) AS source_key, unnest(range(len(others) + 1)) AS strength
        FROM (VALUES
            ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']),
            ('Release date', ['Released Date', 'Released', 'Original release']),
            ('Producer(s)', ['Producer', 'Produced by']),
            ('Composer(s)', ['Theme music composer', 'Music by']),
            ('Production company(s)',
                ['Productioncompany ', 'Productioncompany', 'Productioncompanies ', 'Productioncompanies']),
            ('Director', ['Directed by']),
            ('Country', ['Country of origin']),
            ('Distributor', ['Distributed by']),
            ('Editor(s)', ['Edited by']),
            ('Running time', ['Length'])) AS t(field, others)),
    objects AS (
        SELECT src_order, try_cast(record_json AS JSON) AS record FROM {pages_table}
        WHERE json_type(try_cast(record_json AS JSON)) = 'OBJECT'),
    cells AS (
        SELECT src_order, e.key AS field, e.value::VARCHAR AS value_json,
            CASE e.type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list'
                WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind,
            CASE kind WHEN 'list' THEN list_filter(json_extract_string(e.value, '$[*]'), lambda x: x IS NOT NULL)
                WHEN 'null' THEN NULL ELSE [json_extract_string(e.value, '$')] END AS items,
            if(field IN ('Running time', 'Length'), array_to_string(items, ' '), array_to_string(items, '')) AS raw_text
        FROM objects, json_each(record) AS e
        QUALIFY e.id = max(e.id) OVER (PARTITION BY src_order, e.key)),
    spelled AS (
        SELECT c.* REPLACE (coalesce(s.field, c.field) AS field), c.field AS source_key, s.strength
        FROM cells c LEFT JOIN spellings s ON s.source_key = c.field),
    merged AS (
        SELECT * FROM spelled QUALIFY row_number() OVER (PARTITION BY src_order, field ORDER BY strength) = 1),
    verdicts AS (
        SELECT src_order,
            CASE WHEN count(*) FILTER (field IN ('Director', 'Directed by')) = 0 THEN 'no_director'
                 WHEN count(*) FILTER (field = 'imdb_link') = 0 THEN 'no_link'
                 WHEN count(*) FILTER (field = 'No. of episodes') > 0 THEN 'series' ELSE 'film' END AS verdict,
            {first_match("any_value(raw_text) FILTER (field = 'imdb_link')", "tt[0-9]{7}")} AS imdb_id
        FROM {pages_table} LEFT JOIN cells USING (src_order) GROUP BY src_order),
    firsts AS (
        SELECT min(src_order) AS src_order, imdb_id, count(*) AS copies
        FROM verdicts WHERE verdict = 'film' GROUP BY imdb_id),
    untyped AS (
        SELECT src_order, imdb_id, {", ".join(pivot_exprs)}
        FROM firsts JOIN merged USING (src_order) GROUP BY src_order, imdb_id),
    infoboxes AS (
        SELECT * REPLACE (
            {dollars(collapse_money_ranges("box_office"))} AS box_office,
            {dollars(strip_citations(collapse_money_ranges("budget")))} AS budget,
            {extract_date("release_date")} AS release_date,
            {extract_minutes("running_time")} AS running_time)
        FROM untyped)"""


CATALOG_TYPES = {
    "budget": whole,
    "id": whole,
    "popularity": decimal,
    "release_date": iso_date,
    "revenue": decimal,
    "runtime": decimal,
    "vote_average": decimal,
    "vote_count": whole,
}


def build_clean_catalog_query(source_table: str) -> str:
    """Build a query that filters a raw catalog table to valid, non-adult rows and casts its columns."""
    cast_exprs = ", ".join(
        f"{parser(name)} AS {name}" for name, parser in CATALOG_TYPES.items()
    )
    parse_checks = " AND ".join(
        f"(coalesce(trim({name}, ' '), '') = '' OR {CATALOG_TYPES[name](name)} IS NOT NULL)"
        for name in ("id", "popularity", "release_date")
    )
    return f"""
        SELECT * EXCLUDE (adult) REPLACE ({cast_exprs}, video IS NOT DISTINCT FROM 'True' AS video)
        FROM (SELECT * FROM {source_table} WHERE adult = 'False' AND {whole("budget")} IS NOT NULL AND {parse_checks})"""


def build_movie_ctes(catalog_table: str = "catalog") -> str:
    """Build the CTEs that join the infoboxes to the catalog and produce the movies table."""
    overlapping_columns = (
        "src_order",
        "title",
        "budget",
        "release_date",
        "production_companies",
    )

    def build_rename_clause(suffix: str) -> str:
        return f"EXCLUDE (imdb_id) RENAME ({', '.join(f'{name} AS {name}{suffix}' for name in overlapping_columns)})"

    return f"""
    joined AS (
        SELECT w.imdb_id, c.* {build_rename_clause("_kaggle")}, w.* {build_rename_clause("_wiki")}
        FROM infoboxes w JOIN {catalog_table} c ON w.imdb_id = c.imdb_id),
    flagged_movies AS (
        SELECT imdb_id, id AS kaggle_id, title_kaggle AS title, original_title, tagline, belongs_to_collection,
            url AS wikipedia_url, imdb_link, if(runtime = 0, running_time, runtime) AS runtime,
            if(budget_kaggle = 0, budget_wiki, budget_kaggle) AS budget,
                if(revenue = 0, box_office, revenue) AS revenue,
            release_date_kaggle AS release_date, popularity, vote_average, vote_count, genres, original_language,
            overview, spoken_languages, country, production_companies_kaggle AS production_companies,
            production_countries, distributor, {CREDIT_COLUMNS}, based_on, video
        FROM joined WHERE NOT {DATE_CONFLICT}),
    movies AS (SELECT * EXCLUDE (video) FROM flagged_movies)"""


INFOBOX_CTES = build_infobox_ctes()
CATALOG_CTE = f"catalog AS ({build_clean_catalog_query('catalog_rows')})"
FIRST_PER_ID_CTE = """first_per_id AS (
    SELECT * FROM catalog WHERE id IS NOT NULL QUALIFY src_order = min(src_order) OVER (PARTITION BY id))"""
FILM_GENRES_CTES = f"""{CATALOG_CTE}, {FIRST_PER_ID_CTE},
    film_genres AS (SELECT id AS movie_id, unnest({names("genres")}) AS genre FROM first_per_id)"""
MOVIES_CTES = f"{INFOBOX_CTES}, {CATALOG_CTE}, {build_movie_ctes()}"
VALID_RATINGS_CTE = (
    f"valid AS (SELECT * FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_RATING})"
)
MEAN_RATINGS_CTES = f"""{VALID_RATINGS_CTE},
    means AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM valid GROUP BY 1)"""
CREDITS_CTES = rf"""{MOVIES_CTES},
    entries AS (
        SELECT imdb_id, credit, trim(regexp_replace(unnest(people), '\[\d+\]', '', 'g'), ' ') AS person,
            generate_subscripts(people, 1) AS place
        FROM (UNPIVOT (SELECT imdb_id, {CREDIT_COLUMNS} FROM movies) ON {CREDIT_COLUMNS} INTO NAME credit VALUE people)),
    credits AS (
        SELECT imdb_id, credit, person, min(place)::INTEGER AS billing
        FROM entries WHERE person <> '' AND NOT starts_with(person, '[') GROUP BY ALL)"""
RECRAWL_CTE = """recrawl AS (
    SELECT file_no, e.key::INTEGER AS record_no, e.value::VARCHAR AS record_json
    FROM (SELECT file_no, try_cast(file_text AS JSON) AS content FROM wiki_files) AS f, json_each(content) AS e
    WHERE json_type(content) = 'ARRAY' AND e.type = 'OBJECT')"""
RATING_LINES_CTES = rf"""
    split_lines AS (
        SELECT file_no, line, string_split(line, ',') AS parts
        FROM (SELECT file_no, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line FROM rating_files)
        WHERE line <> ''),
    rating_lines AS (
        SELECT file_no, {whole("parts[1]")} AS user_id, {whole("parts[2]")} AS movie_id,
            {decimal("parts[3]")} AS rating, {whole("parts[4]")} AS rated_epoch,
            len(parts) = 4 AND len(list_filter(parts, lambda part: trim(part, ' ') <> ''))
                = list_count([user_id, movie_id, rating, rated_epoch]) AS is_good
        FROM split_lines)"""
