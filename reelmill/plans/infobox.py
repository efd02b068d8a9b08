"""Parse scraped infobox pages into one typed row per film.

Input pages are a DataFrame with ``src_order`` (any sortable type; lowest comes first) and ``record_json``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import free_text, json_values
from reelmill.functions.columns import built_once, evaluate_once, named, stack_rows
from reelmill.operators import records
from reelmill.operators.dedup import keep_first
from reelmill.operators.key_usage import key_completeness
from reelmill.operators.profiling import SPARSE_NULL_THRESHOLD
from reelmill.operators.records import RECORD, KeyFilter
from reelmill.scratch import checkpoint

# A film page has a director and an IMDb link, but no episode count.
FILM_PAGE = KeyFilter(
    any_of=("Director", "Directed by"),
    all_of=("imdb_link",),
    none_of=("No. of episodes",),
)

# Aliases for each canonical key, highest precedence first. Two of them have a trailing space.
ALIASES = {
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Release date": ("Released Date", "Released", "Original release"),
    "Producer(s)": ("Producer", "Produced by"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Production company(s)": (
        "Productioncompany ",
        "Productioncompany",
        "Productioncompanies ",
        "Productioncompanies",
    ),
    "Director": ("Directed by",),
    "Country": ("Country of origin",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
}

# Keys that hold the title in another language or script. One has both hyphen and en dash variants.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Maps each array column of the film table to its canonical source key.
LIST_COLUMNS = {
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
TEXT_KEYS = ("url", "title", "imdb_link")
MONEY_KEYS = ("Box office", "Budget")
FREE_TEXT_KEYS = (*MONEY_KEYS, "Release date", "Running time")
TYPED_KEYS = (*TEXT_KEYS, *FREE_TEXT_KEYS, *LIST_COLUMNS.values())

PARSED_COLUMN_BY_KEY = {
    "Box office": "box_office",
    "Budget": "budget",
    "Release date": "release_date",
}
PARSED_COLUMNS = ("box_office", "budget", "release_date", "running_time")
FILM_COLUMNS = ("src_order", "imdb_id", *TEXT_KEYS, *PARSED_COLUMNS, *LIST_COLUMNS)
DERIVED_COLUMNS = ("imdb_id", "alt_titles")

# Matches a citation marker in a budget, plus any literal "s" characters that follow it.
BUDGET_CITATION = r"\[\d+\]s*"


def parse_pages(pages: DataFrame, *keys: str) -> DataFrame:
    """Parse the given canonical keys and their aliases, or the full record if no keys are given."""
    return records.parse_records(pages, records.spellings(ALIASES, *keys))


def merged_value(key: str) -> Column:
    """Return the record's value for a canonical key, resolving aliases in precedence order."""
    return records.value_of(*records.spellings(ALIASES, key))


def separator(key: str) -> str:
    """Return the separator for joining list items under ``key``. Only running times need their numbers separated."""
    return " " if key == "Running time" else ""


@built_once
def merged_text(key: str) -> Column:
    """Return ``merged_value`` as a single string."""
    return json_values.joined_text(merged_value(key), separator(key))


def free_text_cells(
    pages: DataFrame, keys: Sequence[str], aliases: records.Aliases | None = None
) -> DataFrame:
    """Return one row per page and populated key, with src_order, field, value and the concatenated ``raw_text``."""
    parsed = records.parse_records(pages, records.spellings(aliases or {}, *keys)).drop(
        "record_json"
    )
    field, value = F.col("field"), F.col("value")
    text_exprs = [
        F.when(field == key, json_values.joined_text(value, separator(key)))
        for key in keys
    ]
    return records.select_cells(parsed, keys, aliases).withColumn(
        "raw_text", evaluate_once(F.coalesce(*text_exprs))
    )


def budget_dollars(text: Column) -> Column:
    """Parse a budget string into a dollar amount, allowing a citation marker between the number and unit."""
    return free_text.dollars(text, ignore=BUDGET_CITATION)


@built_once
def linked_title_id() -> Column:
    """Extract the IMDb id from the record's ``imdb_link``."""
    return free_text.title_id(merged_text("imdb_link"))


def filter_film_pages(
    pages: DataFrame, *keys: str, rule: KeyFilter = FILM_PAGE
) -> DataFrame:
    """Parse pages with ``parse_pages``, keep the film pages and add the ``imdb_id`` from their link."""
    parsed = (
        parse_pages(pages, *keys, *rule.keys, "imdb_link")
        if keys
        else parse_pages(pages)
    )
    return (
        parsed.filter(rule.accepts())
        .drop("record_json")
        .withColumn("imdb_id", linked_title_id())
    )


@built_once
def typed_columns() -> tuple[Column, ...]:
    """Return the expressions that extract the film table's columns from a parsed record."""
    columns = {
        **{key: merged_text(key) for key in TEXT_KEYS},
        "box_office": free_text.dollars(merged_text("Box office")),
        "budget": budget_dollars(merged_text("Budget")),
        "release_date": free_text.date(merged_text("Release date")),
        "running_time": free_text.minutes(merged_text("Running time")),
        **{
            name: json_values.items(merged_value(key))
            for name, key in LIST_COLUMNS.items()
        },
    }
    return tuple(named(columns))


def parse_films(pages: DataFrame) -> DataFrame:
    """Return one typed row per film page, including duplicate scrapes. Supports streaming DataFrames."""
    return (
        filter_film_pages(pages, *TYPED_KEYS).select("*", *typed_columns()).drop(RECORD)
    )


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the first row per ``imdb_id``. All rows with a null id are treated as one film."""
    return keep_first(films, ["imdb_id"], ["src_order"])


def clean_infoboxes(pages: DataFrame) -> DataFrame:
    """Return one typed row per film with a fixed schema, using one parse and one shuffle."""
    return deduplicate_films(parse_films(pages))


def tidy_keys(parsed: DataFrame) -> DataFrame:
    """Normalize the keys of full records by moving alternate titles to ``alt_titles`` and merging aliases."""
    return records.merge_aliases(
        records.nest_keys(parsed, ALT_TITLE_KEYS, "alt_titles"), ALIASES
    )


@built_once
def raw_texts() -> Column:
    """Return a ``raw`` struct holding the source strings of the parsed amounts and release date."""
    return F.struct(
        *named({name: merged_text(key) for key, name in PARSED_COLUMN_BY_KEY.items()})
    ).alias("raw")


def find_parse_failures(typed_films: DataFrame) -> DataFrame:
    """Return the non-null amounts and dates that failed to parse. The input must include the ``raw_texts`` struct."""
    checks = {
        key: {"raw_text": F.col("raw")[name], "is_read": F.isnotnull(name)}
        for key, name in PARSED_COLUMN_BY_KEY.items()
    }
    stacked = typed_films.select("src_order", "imdb_id", stack_rows("field", checks))
    return stacked.filter(F.isnotnull("raw_text") & ~F.col("is_read")).drop("is_read")


def find_page_parse_failures(films: DataFrame) -> DataFrame:
    """Run ``find_parse_failures`` on film pages that were parsed with ``TYPED_KEYS``."""
    return find_parse_failures(
        films.select("src_order", "imdb_id", *typed_columns(), raw_texts())
    )


@dataclass(frozen=True)
class FilmRecords:
    """The first full record of each film with normalized keys, plus completeness statistics per key.

    ``key_usage`` has field, null_count, row_count and ``kept``, which flags the keys retained as columns.
    """

    rows: DataFrame
    key_usage: DataFrame

    @classmethod
    def from_pages(
        cls, pages: DataFrame, null_threshold: float = SPARSE_NULL_THRESHOLD
    ) -> "FilmRecords":
        """Build records from pages. Keys with a null fraction of ``null_threshold`` or more aren't marked ``kept``."""
        rows = checkpoint(tidy_keys(deduplicate_films(filter_film_pages(pages))))
        return cls(rows, key_completeness(rows, DERIVED_COLUMNS, null_threshold))

    def kept_keys(self) -> list[str]:
        """Collect the keys that become columns. The list is small, as each must occur in a fixed fraction of records."""
        return records.collect_pivot_keys(self.key_usage.filter("kept"))

    def untyped_table(self) -> DataFrame:
        """Return every film with ``src_order`` and only the retained columns, with scraped values as arrays."""
        retained_keys = self.kept_keys()
        rows = self._with_title_items().drop(
            *set(DERIVED_COLUMNS).difference(retained_keys)
        )
        scraped_keys = [key for key in retained_keys if key not in DERIVED_COLUMNS]
        return records.pivot_records(
            rows, records.build_column_names(scraped_keys, taken=self.rows.columns)
        )

    def typed_table(self) -> DataFrame:
        """Return all ``clean_infoboxes`` columns regardless of sparsity, ``alt_titles`` and the other retained keys."""
        typed = self._with_title_items().select(
            "src_order", "imdb_id", *typed_columns(), "alt_titles", RECORD
        )
        extra_keys = [
            key
            for key in self.kept_keys()
            if key not in (*TYPED_KEYS, *DERIVED_COLUMNS)
        ]
        return records.pivot_records(
            typed, records.build_column_names(extra_keys, taken=typed.columns)
        )

    def _with_title_items(self) -> DataFrame:
        titles = F.transform_values(
            "alt_titles", lambda _, value: json_values.items(value)
        )
        return self.rows.withColumn("alt_titles", titles)
