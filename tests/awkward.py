"""Small raw tables covering edge cases. All names and malformed text are synthetic test data."""

import json
import random
from pathlib import Path

from tests.support import to_epoch, write_inputs

NO_BREAK = "\xa0"
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)

MOVIE_IDS = [-7, 0, *range(1, 41), 2**53 + 1, 2**63 - 1]
UNKNOWN_MOVIE_IDS = [500, 501]
USER_IDS = [-3, *range(1, 150), 2**62]

TITLES = [
    "Alpha (1995)",
    "alpha! (1996)",
    "Beta, The (2001)",
    "Gamma (2001) ",
    "Delta (2006-2007)",
    "Line\nbreak (2003)\n",
    ' "Quoted" \\ (2010)',
    "Return\r\nof 🎬 (2020)",
    "Сад (1999)",
    "(2000)",
    "X (2000)",
    "Long" + " long" * 60 + " (2004)",
    "",
    None,
]
GENRES = [
    "Drama|Comedy",
    "Drama",
    "drama",
    f"{NO_BREAK}Comedy\t|War|War",
    "|Action",
    "Crime,Drama| ",
    "(no genres listed)",
    " ",
    "",
    None,
]
TAGS = [
    "fun",
    " FUN\t",
    f"{WIDE_SPACE}Fun{NO_BREAK}",
    "slow  burn",
    "slow burn",
    "Été",
    'say "hi", twice\\',
    "two\nlines",
    "🎬",
    "ｚ",
    "NA",
    "\\N",
    "long " * 900,
    NO_BREAK,
    "",
    None,
]
RATINGS = [
    0.5,
    1.0,
    2.0,
    2.5,
    3.0,
    3.7,
    4.0,
    4.0,
    4.25,
    4.5,
    5.0,
    5.0,
    0.0,
    -1.0,
    8.0,
    None,
]
NUMBERS = [
    "1995",
    "2000",
    "2001.0",
    " 2004 ",
    "2e3",
    "-5",
    "12.5",
    "7,5",
    "NaN",
    "\\N",
    "",
    None,
]
DUMP_TITLES = [
    "Alpha",
    "ALPHAS",
    "Alpa",
    "Beta The",
    "Bета the",
    "сады",
    "Y",
    '"Open',
    "\\N",
    None,
]
EVENT_TIMES = [
    0,
    to_epoch("1999-12-31T23:59:59"),
    to_epoch("2000-01-01"),
    to_epoch("2000-02-29T12:00:00"),
    to_epoch("2001-01-15"),
    to_epoch("2022-12-31T23:30:00"),
    to_epoch("2023-06-30"),
    to_epoch("2023-09-30T23:00:00"),
    to_epoch("2023-11-01"),
    to_epoch("2100-11-30T23:59:59"),
]
EVENT_GAPS = [0, 0, 1, 1799, 1800, 1801, 3600, 3601, 5400]
ARRIVAL_DELAYS = [0, 0, 3600, 3 * 86_400, 3 * 86_400 + 1, 20 * 86_400, -3600]


def write_edge_case_inputs(folder: Path, seed: int = 0) -> str:
    """Write all raw tables and return their folder."""
    rng = random.Random(seed)
    movies = [
        (movie_id, rng.choice(TITLES), rng.choice(GENRES)) for movie_id in MOVIE_IDS
    ]
    return write_inputs(
        folder,
        movie_ratings=_generate_events(rng, RATINGS, 1_500),
        movie_tags=_generate_events(rng, TAGS, 700),
        movies=[*movies, *movies[:5], (900, "Idle (1950)", "Western")],
        movie_links=_generate_links(rng),
        **_generate_dumps(rng),
        **_generate_details(rng),
        rating_drops=_generate_rating_drops(),
    )


def _generate_events(rng: random.Random, values: list, count: int) -> list[tuple]:
    """Generate skewed events, including many duplicates of one event.

    One user and one movie each account for about a third of the rows.
    """
    rows = []
    for _ in range(count):
        user_id = 1 if rng.random() < 0.3 else rng.choice(USER_IDS)
        movie_id = (
            1 if rng.random() < 0.3 else rng.choice(MOVIE_IDS + UNKNOWN_MOVIE_IDS)
        )
        event_time = rng.choice(EVENT_TIMES) + rng.choice(EVENT_GAPS)
        arrival_time = max(event_time + rng.choice(ARRIVAL_DELAYS), 0)
        rows.append((user_id, movie_id, rng.choice(values), event_time, arrival_time))
    redelivered = [(*row[:4], to_epoch("2100-12-31")) for row in rows[:40]]
    only_event_in_month = (
        2,
        UNKNOWN_MOVIE_IDS[0],
        values[0],
        to_epoch("1985-05-05"),
        to_epoch("2023-12-01"),
    )
    return [*rows, *redelivered, *[rows[0]] * 100, only_event_in_month]


def _generate_links(rng: random.Random) -> list[tuple]:
    id_formats = ["{:07d}", "{:07d}", "{}", " {}.0 ", "{}e0", "{}.5", "tt{}", ""]
    links = [
        (
            movie_id,
            rng.choice(id_formats).format(rng.randrange(60)),
            rng.choice([None, *range(45)]),
        )
        for movie_id in rng.choices(MOVIE_IDS + UNKNOWN_MOVIE_IDS, k=60)
    ]
    return [*links, *links[:4], (1, "12345678", 2**40), (2, None, None), (3, "-4", 3)]


def _generate_dumps(rng: random.Random) -> dict[str, list[tuple]]:
    title_ids = [f"tt{number:07d}" for number in [*range(5, 300), 12345678]]
    title_types = ["movie"] * 6 + ["Movie", "tvSeries", "\\N", "", None]
    crew_formats = [
        "{0}",
        "{0},{1}",
        " {0} |{1}",
        "{0}|{1},{2}",
        ",{0}",
        "{0},{0}",
        " ",
        "\\N",
        "",
    ]
    basics = [
        (
            title_id,
            rng.choice(title_types),
            *rng.choices(DUMP_TITLES, k=2),
            *rng.choices(NUMBERS, k=3),
        )
        + (rng.choice(["Crime,Drama", "a\tb", "\\N", None]),)
        for title_id in title_ids
    ]
    basics.append(
        ("tt9", "movie", "Long" + " long" * 60 + "s", None, "0", "2005", "90", None)
    )
    crews = [
        (
            title_id,
            rng.choice(crew_formats).format(
                *[f"nm{rng.randrange(150)}" for _ in range(3)]
            ),
        )
        for title_id in title_ids
    ]
    crews += [
        (f"tt{n}", ",".join(f"nm{k}" for k in range(n, n + 25))) for n in (1, 2, 10)
    ]
    names = ["Ann Example", "Ann Example", 'Bo "B", Jr. ', "Cy", "\\N", "", None]
    return {
        "title_basics": basics,
        "title_ratings": [
            (title_id, *rng.choices(NUMBERS, k=2)) for title_id in title_ids[::2]
        ],
        "title_crew": [*crews, ("tt3", None)],
        "name_basics": [(f"nm{number}", rng.choice(names)) for number in range(130)],
    }


def _generate_details(rng: random.Random) -> dict[str, list[tuple]]:
    amounts = [0, 5_000, 5_000, 7_000.0, "9000", 2**40, -1, 12.5, "n/a", True, None]
    array_values = [
        [{"name": "Studio A"}, 3],
        [{"name": f" Studio B{NO_BREAK}"}],
        [{"name": 7}],
        [{"name": ""}],
        [{"id": 1}, {"name": "Second"}],
        [" Plain "],
        [12],
        [None],
        [],
        '[{"name": "Text"}]',
        None,
    ]
    choices = {
        "title": ["Alpha", " padded\r\n", "", 1984, None],
        "release_date": [
            "2006-05-04",
            "1996-02-29",
            "2001-02-29",
            "2006-5-4",
            "1966",
            "",
            None,
        ],
        "original_language": ["en", "en", "EN", "fr", "", None],
        "popularity": [0.5, "3.25", 1e-7, "NaN", None],
        "budget": amounts,
        "revenue": amounts,
        "status": ["Released", "Rumored", None],
        "vote_average": [0, 6.1, 7, "8.5", "junk"],
        "vote_count": [0, 12, 12.0, 2.5],
        "production_companies": array_values,
        "production_countries": array_values,
        "tmdb_id": [3, "4", 5.0, None],
        "fetch_status": ["ok", "ok", "not_found", None],
    }

    def make_payload() -> str:
        fields = {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() < 0.9
        }
        payload = json.dumps(fields, indent=1, ensure_ascii=False)
        return rng.choice(
            [payload] * 12 + [payload[:-9], payload + "}", "[]", "null", "{}", ""]
        )

    statuses = [200] * 6 + [304, 404, 404, 199, 400, 500, None]
    responses = [
        (
            index,
            rng.randrange(40),
            100 + rng.randrange(5),
            rng.choice(statuses),
            make_payload(),
        )
        for index in range(150)
    ]
    return {
        "detail_documents": [(key, make_payload()) for key in [*range(10, 44), 2**40]]
        + [(44, "")],
        "detail_responses": [*responses, *responses[:10], (900, 99, 100, 200, None)],
    }


def _generate_rating_drops() -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    csv_contents = [
        f"{header}\n1,2,3.5,4\n\n1,2,,4\n1,2,3.5,4\n-1,-2,-7,-4",
        f'{BYTE_ORDER_MARK}"rating",x,timestamp,movieId,userId,rating\r\n"4.0",,"1",2,3,junk\r\n',
        f"{header}\n1,2,3\n1,2,3,4,5\n{header}\n1,2,3.,4\n 1,2,3,4\n{'9' * 19},2,3,4\n1,2,3,4\r",
        f'{header}\n"1,2",3,4\n1,2,"",4\n1,2,",4\n1,2,٣,4\n1,2,1e3,4\n \n',
        "1,2,3.5,4\n5,6,1.0,7\n",
        f"\n{header}\n1,2,3,4\n",
        header,
        "",
    ]
    return [
        (f"drop-{index}.csv", content) for index, content in enumerate(csv_contents)
    ]
