"""Small source tables that cover edge cases.

All names, URLs and malformed text are synthetic test data.
"""

import datetime
import json
import random

from reelmill.sources.tables import CATALOG_COLUMNS

RATINGS_HEADER = "userId,movieId,rating,timestamp"
CATALOG_HEADER = ",".join(CATALOG_COLUMNS)


def page(number: int, fields: dict | None = None, **more_fields) -> dict:
    """Build a film page record that links to title ID ``number``."""
    link = f"https://titles.example/title/tt{number:07d}/"
    defaults = {
        "url": f"https://wiki.example/{number}",
        "title": f"Film {number}",
        "year": 2001,
        "imdb_link": link,
    }
    return {**defaults, "Directed by": "Ada Lanvik", **(fields or {}), **more_fields}


def make_named_entries(*names: str) -> str:
    """Serialize the names as a catalog list of ``id``/``name`` entries."""
    return str([{"id": i, "name": name} for i, name in enumerate(names)])


def film(src_order: int, number: int, **fields) -> dict:
    """Build a catalog row with valid defaults, using ``number`` as both the film ID and the title ID."""
    defaults = {
        "adult": "False",
        "video": "False",
        "id": str(number),
        "imdb_id": f"tt{number:07d}",
        "title": f"Film {number}",
        "budget": "1000000",
        "revenue": "2500000",
        "runtime": "100",
        "popularity": "3.5",
        "vote_average": "6.5",
        "vote_count": "40",
        "release_date": "2001-05-20",
        "genres": make_named_entries("Drama"),
    }
    return {"src_order": src_order, **defaults, **fields}


def export(src_order: int, month: int, number: int, **fields) -> dict:
    """Build a catalog update row exported in the given month of 2025."""
    return {
        **film(src_order, number, **fields),
        "export_date": datetime.date(2025, month, 1),
    }


_PAGES = [
    page(
        1,
        {
            "Box office": "$10–12 million",
            "Budget": ["$6", "[2]", " million"],
            "Length": ["1 h", "42"],
        },
    ),
    page(1, title="A later copy"),
    page(
        2,
        {
            "Release date": "December 14, 2006",
            "Starring": ["Bo Tarn[1]", " Bo Tarn ", "[a]", "", None, "Cy"],
        },
    ),
    page(
        3,
        {
            "Released": None,
            "Release date": "1999-03-12",
            "Budget": "$1.234.567",
            "Box office": "$1,234,567 million",
        },
    ),
    page(
        4,
        {
            "Written by": None,
            "Story by": "Di",
            "Writer(s)": ["Di"],
            "Director": ["Ada Lanvik"],
            "Hangul": None,
        },
    ),
    page(
        5,
        {
            "Language": ["English", None, ["Scots", None]],
            "Country": [],
            "Running time": 95,
            "Budget": True,
        },
    ),
    page(
        6,
        {
            "Language": '["English"]',
            "budget": "$5 million",
            "Budget": {"note": "é"},
            "Release date": "0000",
        },
    ),
    page(
        7,
        {
            "Language": ["English"],
            "Productioncompany ": " Acme ",
            "Productioncompany": "Other",
            "French": ["Un", "Deux"],
        },
    ),
    page(
        8,
        {
            "Language": "English",
            "Release date": "February 31, 1999",
            "Box office": "$1.5\u00a0Billion",
            "title": None,
        },
    ),
    page(
        9,
        {
            "Original release": "January\u00a01996",
            "Running time": "90 Minutes",
            "Box office": "$3 million\n$4-5 million",
        },
    ),
    page(
        10,
        {
            "Directed by": ["Ada Lanvik", "Eli Voss"],
            "Release date": "0999",
            "McCune–Reischauer": "Sip 😀",
        },
    ),
    page(11, {"No. of episodes": None}),
    page(
        12,
        {
            "Directed by": None,
            "a.b `c`": 1.5,
            "": "blank key",
            "Durée": "x",
            "src_order": "7",
            "imdb_id": "x",
        },
    ),
    page(
        13,
        imdb_link=["https://titles.example/tt00", "000135"],
        url="https://wiki.example/12",
    ),
    page(14, imdb_link=None, title="Film, 10!"),
    page(15, imdb_link="https://titles.example/TT0000015", url=""),
    {"title": "The Long Harbour Night", "year": 2002, "Director": "Eli Voss"},
    {"Born": "1950", "imdb_link": "https://titles.example/name/nm0000001/"},
    {},
]
_RAW_PAGES = [
    '{"Director": "First", "imdb_link": "tt0000016", "Director": "Last", "title": "a", "title": null}',
    '{"Director": "Cut", "imdb_link": "tt0000017", "title": "cut sho',
    '{"Director": "Trailing", "imdb_link": "tt0000018"} and more',
    '[{"Director": "In a list", "imdb_link": "tt0000019"}]',
    "{'Director': 'Single quotes', 'imdb_link': 'tt0000020'}",
    '{"Director": "A", "imdb_link": "tt0000042", "title": "T", "Notes": {"z": 1, "a": 2.0, "a": 3}, "Language": 2.0}',
    '{"Director": "A", "imdb_link": "tt0000043", "Based on": {"a": 1, "a": 2}, "Language": 2}',
    '{"Director": "With a tail", "imdb_link": "tt0000044"},"x":1',
    "null",
    "",
]
WIKI_RECORDS = [
    (i * 5_000 - 7, text)
    for i, text in enumerate([*map(json.dumps, _PAGES), *_RAW_PAGES])
][::-1]

CATALOG_ROWS = [
    film(
        0,
        1,
        budget="0",
        revenue="0",
        runtime="0",
        genres=make_named_entries("Drama", "Comedy", "Drama"),
    ),
    film(
        3,
        1,
        budget="0",
        revenue="0",
        runtime="0",
        genres=make_named_entries("Drama", "Comedy", "Drama"),
    ),
    film(
        4,
        1,
        title="Another version",
        release_date="2000-01-01",
        genres=make_named_entries("Horror"),
    ),
    film(5, 2, release_date="1953-08-05"),
    film(6, 3, release_date="1953-08-05", budget="0", revenue=None, runtime="  "),
    film(
        7,
        4,
        title="",
        original_title="Quatre  mots en tout",
        overview='Line one\r\nline "two", \\ end',
        tagline="",
    ),
    film(
        8,
        5,
        budget=" +12 ",
        popularity="3e-06",
        vote_count="12.0",
        revenue="1,000",
        runtime="95 min",
        video="True",
    ),
    film(
        9,
        6,
        id=None,
        release_date=" ",
        genres="[]",
        spoken_languages=make_named_entries("English"),
    ),
    film(
        10,
        7,
        production_companies=make_named_entries("acme", ""),
        spoken_languages=make_named_entries("English", "French"),
    ),
    film(
        11,
        8,
        title=None,
        revenue="-25000000.5",
        runtime="104.5",
        vote_average="1e999",
        video=None,
    ),
    film(
        12,
        9,
        release_date="1964-12-31",
        revenue="5.",
        popularity=".5",
        vote_average="7",
    ),
    film(13, 10, release_date="2001-05-20", revenue="9000000", vote_average="8.25"),
    film(
        14,
        12,
        id="9223372036854775807",
        release_date="2016-02-29",
        overview="A quiet harbour.",
    ),
    film(
        15,
        21,
        budget=None,
        id="9223372036854775808",
        popularity="NaN",
        release_date="2001-02-30",
    ),
    film(
        16,
        22,
        budget="1e6",
        release_date="0000-01-01",
        popularity="1d",
        vote_count="\t5",
    ),
    film(17, 23, budget="5\n", release_date="2001-5-2"),
    film(18, 24, adult="True"),
    film(19, 25, adult=" by the tide.", budget="/poster.jpg", id="1997-08-20"),
    film(20, 26, adult=None),
    film(21, 27, adult="False "),
    film(22, 28, imdb_id="0", title="The Long Harbor Night"),
    film(23, 29, imdb_id="0"),
    film(24, 30, imdb_id=None, id=" 31"),
    film(2**40, 16, id="29", release_date="2020-01-01"),
]

CATALOG_UPDATES = [
    export(0, 3, 1, title="March", revenue=None),
    export(1, 2, 1, title="February, late"),
    export(2, 3, 1, title="March again", budget="0"),
    export(3, 4, 1, title="Rejected", budget="lots"),
    export(4, 1, 2, release_date="2006-12-14"),
    export(5, 1, 4, imdb_id="tt9999999"),
    export(6, 1, 40, imdb_id="tt0000013"),
    export(7, 1, 40, imdb_id="tt0000013"),
    export(8, 5, 41, id=None),
    export(9, 5, 7, adult="True"),
    export(10, 5, 8, adult="maybe"),
]


def _make_ratings() -> list[tuple]:
    rng = random.Random(7)
    start = 1_600_000_000
    rows = [
        (
            rng.randrange(60),
            rng.choice([1, 1, 1, 2, 3, 4, 9, 10, 29, 77]),
            rng.randrange(1, 11) / 2,
            epoch,
        )
        for epoch in (start + rng.randrange(70_000_000) for _ in range(700))
    ]
    rows += [(100 + user, 9, 0.5, start + user) for user in range(25)]
    rows += [(200, 1, 4.0, start + offset) for offset in (0, 1_800, 3_601, 3_601)]
    rows += [
        (201, 2, 1.0, start),
        (201, 2, 5.0, start),
        (201, 2, 3.0, start - 5),
        (2**62, 2**63 - 1, 4.5, start),
    ]
    rows += [
        (None, 5, 3.0, start),
        (1, None, 3.0, start),
        (1, 7, None, start),
        (1, 8, 2.0, None),
    ]
    rows += [(None, None, None, None)] * 2
    rows += [
        (2, 31, rating, start)
        for rating in (0.0, 3.75, 10.0, -1.0, float("nan"), float("inf"))
    ]
    rows += [
        (3, 1, 2.5, epoch)
        for epoch in (
            0,
            -1,
            1,
            4_102_444_799,
            4_102_444_800,
            start * 1_000,
            -(2**63),
            2**63 - 1,
        )
    ]
    return [(i * 37 - 100, *row) for i, row in enumerate(rows)]


RATINGS = _make_ratings()

WIKI_FILES = [
    (
        9,
        json.dumps(
            [page(50, title="Later file"), page(1, title="Recrawled")], indent=2
        ),
    ),
    (
        2,
        json.dumps(
            [
                3,
                page(50, {"Release dates": ["2001"], "Budget": None}),
                None,
                "{}",
                [page(51)],
                {},
                page(50),
            ]
        ),
    ),
    (3, "[]"),
    (4, '{"error": "rate limited"}'),
    (5, json.dumps([page(52), page(53)])[:-20]),
    (6, json.dumps([page(54)]) * 2),
    (-1, ' [{"title": 1, "Title": [], "title": "\\u00e9"}, "\\u007b}"]\n'),
    (8, ""),
    (12, '[{"title":"a"}],"x":1'),
]

RATING_FILES = [
    (
        5,
        f"{RATINGS_HEADER}\n1,1,4.0,1700000000\n\n2, 1 ,4.00,\n,99,1e0,5\n1,1,4.0,1700000000",
    ),
    (
        1,
        f"{RATINGS_HEADER}\r\n1,2,3.5,7\r\n\r\n{RATINGS_HEADER}\r\n"
        "1;2;3;4\r\n1,2,3\r\n1,2,3,4,\r\n  \r\n,,,\r\n1,2,3,4\r",
    ),
    (
        7,
        f'{RATINGS_HEADER}\n1.0,2,3,4\n1,2,NaN,4\n1,2,four,4\n"1",2,3,4\n9223372036854775808,2,3,4\n+1,-2,.5,0\n',
    ),
    (8, RATINGS_HEADER),
    (-3, "1,1,1.0,1\n2,2,2.0,2\n"),
    (10, ""),
    (11, f"\n{RATINGS_HEADER}\n3,3,3.0,3\n"),
]

CATALOG_FILES = [
    (
        0,
        f'{CATALOG_HEADER}\nFalse,NA,"N/A",NaN,null,"",na, x ,"a,""b""\nc\\",\\'
        + ",1" * 11
        + "\n\nFalse,short\n",
    ),
    (
        1,
        f'{CATALOG_HEADER}\r\nFalse,"two\r\nlines"{",2" * 18},"end"\r\n'
        f"\r\n#x,NA\r\n{'3,' * 24}\r\n \r\n,\r\nlast",
    ),
    (2, CATALOG_HEADER),
    (4, ""),
]

TABLES = {
    "wiki_records": WIKI_RECORDS,
    "catalog_rows": CATALOG_ROWS,
    "ratings": RATINGS,
    "catalog_updates": CATALOG_UPDATES,
    "wiki_files": WIKI_FILES,
    "catalog_files": CATALOG_FILES,
    "rating_files": RATING_FILES,
}
