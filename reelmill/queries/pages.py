"""Queries on the scraped pages: key profiling, key normalization and the cleaned infobox table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import free_text, json_values
from reelmill.functions.columns import evaluate_once
from reelmill.operators import key_usage, records
from reelmill.operators.dedup import first_with_totals
from reelmill.operators.ordering import select_slices
from reelmill.operators.profiling import SPARSE_NULL_THRESHOLD
from reelmill.operators.records import RECORD, KeyFilter, parse_records, value_of
from reelmill.plans import infobox
from reelmill.plans.infobox import (
    ALIASES,
    ALT_TITLE_KEYS,
    FILM_PAGE,
    FREE_TEXT_KEYS,
    FilmRecords,
)
from reelmill.queries import inputs
from reelmill.sinks.destination import Destination, Target
from reelmill.sources.tables import read_table

PREVIEW = {"head": slice(0, 5), "middle": slice(3600, 3605), "tail": slice(-5, None)}


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_records")


def _read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(_read_pages(spark, data_dir)).drop("record_json")


def clean_wiki(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Parse scraped pages into one typed row per film.

    Writes ``infobox_films``, which also includes alternate titles and all other non-sparse keys, and writes
    unparseable amounts and dates to ``infobox_rejects``. Returns the fixed columns of ``infobox_films``.
    """
    target = Destination.at(spark, destination)
    films = FilmRecords.from_pages(_read_pages(spark, data_dir))
    target.table("infobox_rejects").replace(
        infobox.find_page_parse_failures(films.rows)
    )
    table = target.table("infobox_films")
    table.replace(films.typed_table())
    return table.read().select(*infobox.FILM_COLUMNS)


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few pages from the start, middle and end of the dump."""
    return select_slices(
        _read_pages(spark, data_dir),
        "src_order",
        PREVIEW,
        label="section",
        position="record_no",
    )


def key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each key: alphabetical rank, record count and counts by value type."""
    return key_usage.profile_keys(
        _read_parsed_records(spark, data_dir), order="src_order"
    )


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare key usage between the dump and the recrawl to identify rules made stale by schema drift."""
    return key_usage.key_drift(
        _read_parsed_records(spark, data_dir),
        parse_records(inputs.recrawled_pages(spark, data_dir)),
    )


def filter_film_records(
    spark: SparkSession, data_dir: str, rule: KeyFilter = FILM_PAGE
) -> DataFrame:
    """Classify pages by key presence to separate films from series, people and other pages."""
    page_class = rule.verdict(
        failed=("no_director", "no_link", "series"), passed="film"
    )
    return parse_records(_read_pages(spark, data_dir), rule.keys).select(
        "src_order", page_class.alias("verdict")
    )


def filter_key_presence(
    spark: SparkSession, data_dir: str, rule: KeyFilter = FILM_PAGE
) -> DataFrame:
    """Return the unmodified pages that match ``rule`` (film pages by default)."""
    return (
        parse_records(_read_pages(spark, data_dir), rule.keys)
        .filter(rule.accepts())
        .drop(RECORD)
    )


def extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the IMDb ID from every page that has an IMDb link."""
    link = infobox.merged_text("imdb_link").alias("imdb_link")
    links = infobox.parse_pages(_read_pages(spark, data_dir), "imdb_link").select(
        "src_order", link
    )
    return links.filter(F.isnotnull("imdb_link")).withColumn(
        "imdb_id", free_text.title_id(F.col("imdb_link"))
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate film pages by IMDb ID, keeping the first page and counting the pages per ID."""
    text_columns = [infobox.merged_text(key).alias(key) for key in ("url", "title")]
    films = infobox.filter_film_pages(
        _read_pages(spark, data_dir), "url", "title"
    ).select("src_order", "imdb_id", *text_columns)
    return first_with_totals(
        films, ["imdb_id"], ["src_order"], copies=F.count("*")
    ).select(*films.columns, "copies")


def merge_alias_keys(
    spark: SparkSession, data_dir: str, aliases: records.Aliases = ALIASES
) -> DataFrame:
    """Return the source key selected for each canonical key on each page, with its items."""
    parsed = parse_records(
        _read_pages(spark, data_dir), records.spellings(aliases, *aliases)
    )
    resolved = records.resolve_aliases(parsed, aliases)
    return resolved.select(
        "src_order",
        "field",
        "source_key",
        json_values.items(F.col("value")).alias("items"),
    )


def alias_conflicts(
    spark: SparkSession, data_dir: str, aliases: records.Aliases = ALIASES
) -> DataFrame:
    """List the values overwritten when aliases are merged, such as a screenwriter replaced by a story author."""
    parsed = parse_records(
        _read_pages(spark, data_dir), records.spellings(aliases, *aliases)
    )
    return records.find_alias_conflicts(parsed.drop("record_json"), aliases)


def fold_keys_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each page's alternate titles in a map column and list the nested and remaining keys."""
    nested = records.nest_keys(
        _read_parsed_records(spark, data_dir), ALT_TITLE_KEYS, "alt_titles"
    )
    return nested.select(
        "src_order",
        F.sort_array(F.map_keys("alt_titles")).alias("folded_keys"),
        F.sort_array(F.map_keys(RECORD)).alias("other_keys"),
    )


def fold_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's map of alternate titles into one row per entry."""
    nested = records.nest_keys(
        _read_parsed_records(spark, data_dir), ALT_TITLE_KEYS, "alt_titles"
    )
    with_key_counts = nested.withColumns(
        {"folded_keys": F.size("alt_titles"), "other_keys": F.size(RECORD)}
    )
    entries = with_key_counts.select(
        "*", F.explode("alt_titles").alias("alt_key", "value")
    )
    items = json_values.items(F.col("value")).alias("items")
    return entries.select("src_order", "alt_key", items, "folded_keys", "other_keys")


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page's remaining cells after extracting alternate titles and merging aliases."""
    cells = records.all_cells(
        _read_parsed_records(spark, data_dir).transform(infobox.tidy_keys)
    )
    return cells.select(
        "src_order", "field", json_values.items(F.col("value")).alias("items")
    )


def records_to_table(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Pivot the pages into a wide table with one column per key.

    Writes the table to ``wide_pages`` and the key-to-column mapping to ``wide_page_columns``. Returns the
    non-null cells of the written table.
    """
    target = Destination.at(spark, destination)
    parsed = _read_parsed_records(spark, data_dir)
    column_names = records.build_column_names(
        records.collect_pivot_keys(records.all_cells(parsed)), taken=parsed.columns
    )
    wide_table = target.table("wide_pages")
    mapping_table = target.table("wide_page_columns")
    wide_table.replace(records.pivot_records(parsed, column_names))
    mapping_table.replace(records.build_column_mapping(spark, column_names))
    return records.unpivot_records(wide_table.read(), column_names)


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    destination: Target = None,
    null_share: float = SPARSE_NULL_THRESHOLD,
) -> DataFrame:
    """Return null counts per infobox column and write the films without the sparse columns.

    Writes to ``dense_infoboxes``. A column is dropped if its null fraction is at least ``null_share``.
    """
    films = FilmRecords.from_pages(_read_pages(spark, data_dir), null_share)
    Destination.at(spark, destination).table("dense_infoboxes").replace(
        films.untyped_table()
    )
    return films.key_usage


def filter_by_value_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells, across all keys, whose JSON type is number, boolean or object."""
    cells = records.all_cells(_read_parsed_records(spark, data_dir))
    typed_cells = cells.select(
        "src_order",
        "field",
        evaluate_once(json_values.kind(F.col("value"))).alias("kind"),
        "value",
    )
    non_text_cells = typed_cells.filter(
        F.col("kind").isin("number", "boolean", "object")
    )
    return non_text_cells.withColumn(
        "value_json", json_values.as_text(F.col("value"))
    ).drop("value")


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List money, date and duration cells that aren't plain strings, with the text passed to the parsers."""
    cells = infobox.free_text_cells(_read_pages(spark, data_dir), FREE_TEXT_KEYS)
    value = F.col("value")
    return cells.filter(F.isnull(json_values.string_value(value))).select(
        "src_order",
        "field",
        json_values.kind(value).alias("kind"),
        F.array_size(json_values.items(value)).alias("item_count"),
        F.col("raw_text").alias("joined_text"),
    )


def value_counts_lists(
    spark: SparkSession, data_dir: str, key: str = "Language"
) -> DataFrame:
    """Return value counts for a key that holds strings or lists, treating each list as one ordered value."""
    value_json = F.coalesce(json_values.as_json(value_of(key)), F.lit("null")).alias(
        "value_json"
    )
    return (
        parse_records(_read_pages(spark, data_dir), [key])
        .groupBy(value_json)
        .agg(F.count("*").alias("record_count"))
    )
