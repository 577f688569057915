"""Small source tables for the tests. All titles, people, tags and malformed values are synthetic."""

import csv
import gzip
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from filmlake.sources.delimited import FILE_NAMES
from filmlake.sources.tables import CATALOGUE_SCHEMAS, SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Tables = dict[str, list[dict]]


def table(text: str) -> list[dict]:
    """Parse ``;``-delimited text with a header line into rows. Empty fields become null."""
    header, *lines = [line.strip().split(";") for line in text.strip().splitlines()]
    return [
        {name: value or None for name, value in zip(header, line)} for line in lines
    ]


# A dataset small enough to verify by hand. Column names match the upstream source files.
GOLDEN_TABLES: Tables = {
    "title_basics": table(r"""
        tconst;titleType;primaryTitle;isAdult;startYear;runtimeMinutes;genres
        tt0000001;movie;Alpha;0;2017;90;Drama,Comedy
        tt0000002;movie;Beta;0;2017;\N;Drama
        tt0000003;movie;Gamma;0;2017;101;\N
        tt0000004;movie;Delta;1;\N;80;Horror
        tt0000005;short;Epsilon;0;2017;5;Short
        tt0000006;movie;Zeta;0;2016;120;Action
        tt10000007;movie;Eta;0;2017;95;Action
        tt0000008;movie;Theta;0;2017;88;Western
    """),
    "title_ratings": table("""
        tconst;averageRating;numVotes
        tt0000001;8.0;6
        tt0000002;9.0;10
        tt0000005;7.0;3
        tt0000006;9.2;50
        tt10000007;9.0;4
        tt0000008;7.0;9
    """),
    "title_principals": table("""
        tconst;ordering;nconst;category
        tt0000001;1;nm0000001;director
        tt0000001;2;nm0000002;composer
        tt0000005;1;nm0000001;director
    """),
    "title_crew": table(r"""
        tconst;directors;writers
        tt0000001;nm0000001;\N
    """),
    "name_basics": table(r"""
        nconst;primaryName;birthYear;deathYear
        nm0000001;Ari Example;1950;\N
        nm0000002;Bo Sample;1900;1980
    """),
    "site_movies": table("""
        movieId;title;genres
        1;Alpha (2017);Comedy|Romance
        2;Beta, The (Le Beta) (2017);Drama
        3;Gamma;Comedy
        5;Epsilon (2017);Animation
        8;Theta (2017);Western
        9;Iota (2001);War
    """),
    "site_links": table("""
        movieId;imdbId
        1;0000001
        2;0000002
        3;0000003
        5;0000005
        6;0000006
        8;0000008
    """),
    "site_ratings": table("""
        userId;movieId;rating;timestamp
        1;1;4.0;1500000000
        2;1;5.0;1500000000
        1;3;4.0;1500000000
        2;3;4.5;1500000000
        1;6;1.0;1500000000
        1;8;;1500000000
        1;9;3.0;1500000000
    """),
    "site_tags": table("""
        userId;movieId;tag;timestamp
        1;2;epic;1500000000
        1;2;epic;1500000000
        1;6;epic;1500000100
        2;6;Epic;1500000200
        2;1;funny;1500000300
        2;9;lost;1500000400
    """),
    "genome_scores": table("""
        movieId;tagId;relevance
        1;1;0.5
        1;2;0.25
        1;3;0.75
        9;1;0.125
    """),
    "genome_tags": table("""
        tagId;tag
        1;moody
        2;spying
    """),
}

TITLE_NAMES = [
    "Mill",
    "The Mill",
    "Mill, The",
    "mills",
    "Mall",
    "A Mil",
    " Mill ",
    "Mïll",
    "Mïll",
    "M",
    "The ",
    "",
    "1984",
    '"Open quote',
    'Say "when"',
    "Back\\slash\\",
    "Tab\there",
    "Two\nlines",
    "水車",
    "水車🎬",
    "#1",
    "Mill (Uncut)",
    "(500) Mills",
    "A very long title that goes on " * 9,
    "A very long title that goes on " * 9 + "s",
    "\\N",
    None,
]
YEAR_SUFFIXES = [
    " (2017)",
    " (2017)",
    " (2016)",
    " (2018) ",
    "(2015) ",
    " (2016-2017)",
    " (2017",
    " (2017))",
    "",
]
INVALID_NUMBERS = [
    "n/a",
    "3,5",
    "NaN",
    "Infinity",
    "4d",
    "0x1p2",
    "",
    "\\N",
    "4\n",
    "\t4",
    "٤",
    None,
]
EDGE_CASE_VOTES = ["0", "-4", "1,204", "12.7", "2147483648", None]
INVALID_TIMESTAMPS = [
    "1500000000000",
    "2017-07-14T02:40:00",
    "-5",
    " 150000000",
    "150000000\n",
    "",
    None,
]
TAGS = [
    "epic",
    "Epic",
    " epic",
    "so  slow",
    "so\tslow",
    "SO SLOW ",
    "a|b",
    'a,"b"',
    "é",
    "É",
    "🎬",
    "null",
    "\\N",
    " ",
    "",
]
MIDNIGHT_TIMESTAMPS = [
    0,
    1_529_884_800,
    1_530_403_200,
    1_530_489_600,
    1_546_041_600,
    1_546_128_000,
    1_546_214_400,
]


def generate_edge_case_tables(seed: int = 1) -> Tables:
    """Generate random low-cardinality tables with frequent ties, key collisions, duplicates and nulls."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_weighted(typical_values: list, edge_cases: list):
        return pick(typical_values if rng.random() < 0.85 else edge_cases)

    def random_delimited_list(items: list[str], delimiter: str) -> str | None:
        return pick_weighted(
            [delimiter.join(rng.choices(items, k=rng.randint(1, 3)))], ["\\N", "", None]
        )

    def random_timestamp() -> str | None:
        offset = pick([0, 0, 1, 1_800, 1_801, 3_600, 3_601, 5_400, 7_200, 86_399])
        return pick_weighted(
            [str(pick(MIDNIGHT_TIMESTAMPS) + offset)],
            [*INVALID_TIMESTAMPS, "0000000007", "9999999999"],
        )

    def make_event(users: list[int], **fields: str | None) -> dict:
        return {
            "userid": pick(users),
            "movieid": pick(skewed_movieids),
            **fields,
            "timestamp": random_timestamp(),
        }

    def make_title(tconst: str | None) -> dict:
        return {
            "tconst": tconst,
            "titletype": pick_weighted(
                ["movie"] * 5 + ["short"], ["Movie", "movie ", None]
            ),
            "primarytitle": pick(TITLE_NAMES),
            "originaltitle": pick(TITLE_NAMES),
            "isadult": pick_weighted(["0", "1"], ["2017", "\\N", None]),
            "startyear": pick_weighted(
                ["2016", "2017", "2017", "2018", "2009"],
                ["19??", " 2017", "02017", "\\N", None],
            ),
            "endyear": "\\N",
            "runtimeminutes": pick_weighted(
                ["90"], ["90 min", "9999999999", "-1", "\\N", None]
            ),
            "genres": random_delimited_list(
                ["Drama", "Comedy", "Sci-Fi", " Drama", "", "\\N"], ","
            ),
        }

    imdbids = [f"{number:07d}" for number in range(1, 41)]
    tconsts = [f"tt{imdbid}" for imdbid in imdbids] + [
        "xx0000001",
        "tt00x00002",
        "tt10000001",
        "tt",
        "t",
    ]
    nconsts = [f"nm{number:07d}" for number in range(1, 15)] + ["xx0000001", "nm"]
    movieids = [*range(1, 45), -3, 2**40, 2**62 + 1]
    userids = [*range(1, 15), 2**40, 2**62 + 1]
    skewed_movieids = [1] * 12 + movieids[:10] * 3 + movieids

    basics = [make_title(tconst) for tconst in tconsts[:2] + tconsts[4:]]
    updates = []
    for updateid in rng.sample(range(1_000), 90):
        record = pick_weighted(
            [make_title(pick([*tconsts[:12], "tt7000001", "tt", None]))],
            basics[:8] + updates[-5:],
        )
        changed_at = datetime(2018, 12, 1, tzinfo=UTC) + timedelta(
            hours=rng.randrange(12)
        )
        updates.append(
            record
            | {
                "updateid": updateid,
                "changed": changed_at,
                "delivered": date(2018, 12, pick([10, 17])),
            }
        )

    credits = [
        (tconst, pick(nconsts)) for tconst in tconsts for _ in range(rng.randint(0, 6))
    ]
    credits += [
        (f"tt8{edge:06d}", f"nm8{edge + endpoint:06d}")
        for edge in [*range(6), 9, 10]
        for endpoint in (0, 1)
    ]
    credits += [("tt8000000", nconsts[3]), ("tt9000000", "nm9000000")]
    categories = ["director", "director", "actor", "actress", "writer"]
    half_star_ratings = [str(step / 2) for step in [*range(1, 11), 8, 9, 10, 10]]
    edge_case_ratings = [
        *INVALID_NUMBERS,
        "4",
        "3.50",
        " +4.5 ",
        "25e-1",
        ".5",
        "5.",
        "0.0",
        "7.5",
        "-1.0",
        "3.25",
    ]
    ratings = [
        make_event(userids, rating=pick_weighted(half_star_ratings, edge_case_ratings))
        for _ in range(900)
    ]
    ratings += [
        {"userid": 100 + user, "movieid": 2, "rating": "5.0", "timestamp": "1540000000"}
        for user in range(22)
    ]
    tags = [
        make_event(userids[-5:], tag=pick_weighted(TAGS, [None])) for _ in range(500)
    ]
    genome_tags = {1: "moody", 2: "moody", 3: "é, too", 4: "", 2**40: "far"}

    return {
        "title_basics": basics,
        "title_updates": updates + rng.sample(updates, 8),
        "title_ratings": [
            {
                "tconst": tconst,
                "averagerating": pick_weighted(
                    ["9.0", "9.9", "7.5", "6.95", "8.25"], INVALID_NUMBERS
                ),
                "numvotes": pick_weighted(
                    ["6", "100", "5000", "2147483647"], EDGE_CASE_VOTES
                ),
            }
            for tconst in rng.sample(tconsts, 38)
        ],
        "title_principals": [
            {
                "tconst": tconst,
                "ordering": str(i),
                "nconst": nconst,
                "category": pick_weighted(categories, ["\\N", None]),
            }
            for i, (tconst, nconst) in enumerate(credits)
        ],
        "title_crew": [
            {
                "tconst": tconst,
                "directors": random_delimited_list([*nconsts, ""], ","),
                "writers": random_delimited_list(nconsts, ", "),
            }
            for tconst in tconsts[:-3]
        ],
        "name_basics": [
            {
                "nconst": nconst,
                "primaryname": pick(TITLE_NAMES),
                "birthyear": pick(["1950", "\\N", None]),
                "deathyear": "\\N",
            }
            for nconst in nconsts[:10] + nconsts[12:]
        ],
        "site_movies": [
            {
                "movieid": movieid,
                "title": pick_weighted(
                    [pick(TITLE_NAMES[:-1]) + pick(YEAR_SUFFIXES)], TITLE_NAMES
                ),
                "genres": random_delimited_list(
                    ["Drama", "Comedy", "SciFi", "(none given)", "", "\\N"], "|"
                ),
            }
            for movieid in movieids[:4] + movieids[6:] + list(range(200, 260))
        ],
        "site_links": [
            {
                "movieid": movieid,
                "imdbid": pick_weighted(imdbids[:30], [None, "", "1", "9999999"]),
            }
            for movieid in movieids[:8] + movieids[10:]
        ],
        "site_ratings": ratings + rng.sample(ratings, 60),
        "site_tags": tags + rng.sample(tags, 40),
        "genome_scores": [
            {
                "movieid": movieid,
                "tagid": tagid,
                "relevance": pick_weighted(
                    ["0", "0.1", "0.5", "0.975", "1e-2"], INVALID_NUMBERS
                ),
            }
            for movieid in movieids[:14] + movieids[-14:]
            for tagid in rng.sample([1, 2, 3, 4, 5, 2**40], rng.randint(1, 6))
        ],
        "genome_tags": [
            {"tagid": tagid, "tag": tag} for tagid, tag in genome_tags.items()
        ],
    }


def write_parquet(tables: Tables, output_dir: Path) -> str:
    """Write every source table as Parquet. Missing tables are written empty and missing columns as null."""
    for name, schema in SCHEMAS.items():
        rows = [
            {column.lower(): value for column, value in row.items()}
            for row in tables.get(name, [])
        ]
        fields = dict(field.split() for field in schema.split(","))
        columns = {
            column: pa.array([row.get(column) for row in rows]) for column in fields
        }
        typed_columns = {
            column: columns[column].cast(ARROW_TYPES[dtype])
            for column, dtype in fields.items()
        }
        pq.write_table(pa.table(typed_columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_delimited_sources(tables: Tables, output_dir: Path) -> str:
    """Write each table as a single file in its upstream format (gzipped TSV or plain CSV), without using Spark."""
    for name, rows in tables.items():
        lines = [
            list(rows[0]),
            *([value or "" for value in row.values()] for row in rows),
        ]
        if name in CATALOGUE_SCHEMAS:
            with gzip.open(
                output_dir / FILE_NAMES[name], "wt", encoding="utf-8"
            ) as file:
                file.writelines("\t".join(line) + "\n" for line in lines)
        else:
            with open(
                output_dir / FILE_NAMES[name], "w", encoding="utf-8", newline=""
            ) as file:
                csv.writer(file).writerows(lines)
    return str(output_dir)
