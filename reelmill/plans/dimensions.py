"""Normalize the catalog's serialized lists, such as ``[{'id': 18, 'name': 'Drama'}]``, into lookup and link tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.casts import is_blank
from reelmill.functions.columns import stack_rows
from reelmill.operators.joins import HotKeys
from reelmill.scratch import checkpoint_table
from reelmill.sinks.destination import Destination

# Maps each serialized column to the key that identifies its entries.
IDENTIFIERS = {
    "genres": "id",
    "production_companies": "id",
    "belongs_to_collection": "id",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
}
LOOKUP_KEY = ["field", "entry_key"]

# A single- or double-quoted string. A backslash escapes the next character; escape sequences are kept verbatim.
_STRING = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_MEMBER = rf"""({_STRING})\s*+:\s*+({_STRING}|[^\s,:'"\[\]{{}}]++)"""
_ENTRY = rf"\{{\s*+(?:{_MEMBER}\s*+(?:,\s*+|(?=\}})))*+\}}"
_NESTED_LITERAL = (
    rf"\A\s*+(?:{_ENTRY}|\[\s*+(?:{_ENTRY}\s*+(?:,\s*+|(?=\])))*+\])\s*+\z"
)


def store_dimensions(films: DataFrame, destination: Destination) -> None:
    """Overwrite ``catalog_lookups``, ``catalog_links`` and ``packed_rejects`` from clean rows with unique ids.

    Entries missing an identifier or name are skipped without shifting later positions. A link's ``place`` is the
    entry's first position in the film's list. A lookup takes its ``name`` from the first film in source order.
    """
    field_exprs = {
        field: {"identifier": F.lit(key), "raw_text": F.col(field)}
        for field, key in IDENTIFIERS.items()
    }
    serialized = films.select(
        "id", "src_order", stack_rows("field", field_exprs)
    ).filter(~is_blank(F.col("raw_text")))
    serialized = checkpoint_table(
        serialized.withColumn("is_readable", F.col("raw_text").rlike(_NESTED_LITERAL))
    )
    destination.table("packed_rejects").replace(
        serialized.filter("NOT is_readable").select("id", "field", "raw_text")
    )

    grouped_entries = _parse_entries(serialized.filter("is_readable")).groupBy(
        "id", "src_order", *LOOKUP_KEY
    )
    links = checkpoint_table(
        grouped_entries.agg(
            F.min("place").alias("place"), F.min_by("name", "place").alias("name")
        )
    )
    lookups = links.groupBy(*LOOKUP_KEY).agg(
        F.min_by("name", "src_order").alias("name"), F.count("*").alias("film_count")
    )
    destination.table("catalog_lookups").replace(lookups)
    destination.table("catalog_links").replace(links.select("id", *LOOKUP_KEY, "place"))


def links_with_lookups(destination: Destination) -> DataFrame:
    """Join the stored links to the lookup table to add ``name`` and ``film_count``."""
    links, lookups = (
        destination.table(name).read() for name in ("catalog_links", "catalog_lookups")
    )
    joined = HotKeys.from_sizes(lookups, LOOKUP_KEY, "film_count").join(
        links, lookups, spread_by="id"
    )
    return joined.select(*links.columns, "name", "film_count")


def _parse_entries(df: DataFrame) -> DataFrame:
    entries = df.select(
        "*",
        F.posexplode(F.regexp_extract_all("raw_text", F.lit(_ENTRY), 0)).alias(
            "at", "entry"
        ),
    )
    keys, values = (
        F.transform(F.regexp_extract_all("entry", F.lit(_MEMBER), group), _unquote)
        for group in (1, 2)
    )

    def get_value(key: Column) -> Column:
        return F.get("values", F.array_position("keys", key).cast("int") - 1)

    entry_cols = {
        "entry_key": get_value(F.col("identifier")),
        "name": get_value(F.lit("name")),
        "place": F.col("at") + 1,
    }
    return (
        entries.withColumns({"keys": keys, "values": values})
        .withColumns(entry_cols)
        .dropna(subset=["entry_key", "name"])
    )


def _unquote(value: Column) -> Column:
    return F.when(value != "None", F.regexp_replace(value, r"""\A['"]|['"]\z""", ""))
