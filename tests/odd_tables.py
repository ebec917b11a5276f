"""Generate small random tables with many edge cases.

All data is synthetic, and the malformed payloads are intentional.
"""

from __future__ import annotations

from random import Random

from tests.rows import (
    CITY_POINT,
    CITY_RING,
    DAY,
    HOUR,
    LEXICON,
    at,
    to_json_payload,
    make_post,
)

_AUTHORS = [
    None,
    "",
    "Ann",
    "ANN",
    "ann",
    "Émile",
    "émile",
    *(f"u{n}" for n in range(25)),
]
_WORDS = [
    *(word for word, _, _ in LEXICON),
    *(
        "VERY",
        "Good,",
        "gööd",
        "not",
        "very",
        "",
        "\t",
        "😀",
        ":)",
        ":(",
        ":é)",
        ",",
        "the",
    ),
    *(
        "#",
        "@",
        "##",
        "#a",
        "#a",
        "#A",
        "#a,",
        "#Café",
        "#CAFÉ",
        "#日本",
        "x\n#hid",
        "#one\n#two",
    ),
    *(
        "😀#a",
        "a@b",
        "@Ann:",
        "@ann",
        "@ANN's",
        "@@",
        "@-",
        '#"q"\\',
        " #nb",
        "#a#b",
        "𝐀#no",
    ),
    *(f"#t{n}" for n in range(14)),
    *(f"@u{n}" for n in range(25)),
]
_POINTS = [
    *(
        None,
        None,
        None,
        [],
        [-0.1],
        [None, 51.5],
        [-0.1, None],
        [-0.1, 51.5, 7.0],
        [0.0, 0.0],
    ),
    *(
        [-0.2287, 51.411],
        [-0.0294, 51.5755],
        [-0.228701, 51.5],
        [51.5, -0.1],
        [-0.13, 51.51],
    ),
    *([-0.00005, 51.5], [-0.0000004, 51.5], [400.0, -200.0], CITY_POINT, CITY_POINT),
]
_RINGS = [
    *(
        None,
        [],
        CITY_RING,
        CITY_RING,
        CITY_RING[:3],
        CITY_RING + CITY_RING[:1],
        CITY_RING[::-1],
    ),
    [*CITY_RING[:3], None],
    [*CITY_RING[:3], [0.0]],
    [*CITY_RING[:3], [None, 51.25], [0.0, 51.25]],
    [CITY_POINT] * 4,
    [[-6.5, 49.9], [-6.5, 55.9], [1.9, 55.9], [1.9, 49.9]],
    [[-170.0, -80.0], [-170.0, 80.0], [170.0, 80.0], [170.0, -80.0]],
    [[-0.0294, 51.5755], [-0.0294, 51.6], [0.1, 51.6], [0.1, 51.5755]],
    [[2.2, 48.8], [2.2, 48.9], [2.4, 48.9], [2.4, 48.8]],
]
_ARRIVAL_DELAYS = [
    0,
    0,
    0,
    0.3,
    1,
    2,
    4,
    -1,
    -3 * DAY,
    1800,
    DAY,
    DAY + 0.000001,
    2 * DAY,
]
_NON_POST_LINES = [
    *(
        "",
        " ",
        "\t\r\n",
        "null",
        "[]",
        "{}",
        "7",
        '"text"',
        "Too many connections",
        '{"id":1',
    ),
    *(
        '{"limit":{"track":5}}',
        '{"limit":null}',
        '{"delete":{"id":1}}',
        '{"id":1}{"id":2}',
    ),
    '[{"text":"#a","user":{"screen_name":"ann"}}]',
    '{"text":"#a","user":{"screen_name":"ann"}} and more',
    "{'text':'#a','user':{'screen_name':'ann'}}",
    '{"quoted":{"id":9,"text":"#a","user":{"screen_name":"ann"}},"lang":"en"}',
    '{"text":"#a","user":{"screen_name":"ann"},"timestamp_ms":"-5","limit":1}',
    '{"text":"#a","user":{"screen_name":"ann"},"timestamp_ms":"99999999999999999"}',
    '{"text":"#a","user":{"screen_name":"ann"},"timestamp_ms":"9999999999999999999999"}',
]
_SENTIMENT_LABELS = [
    "very positive",
    "positive",
    "neutral",
    "negative",
    "very negative",
]
_EDGE_CASE_MARKERS = [
    *(
        None,
        "",
        "test",
        "([-0.1",
        "([-0.1], (0.5, 'positive'))",
        "([-0.1, 51.5], (0.5, ''))",
    ),
    *("([None, None], (nan, 'neutral'))", "([-0.1, 51.5], (0.5, 'Positive'))"),
    *("{(-5e-05,51.),(+.5,' positive ')},resent", "([-0.1, 95], (0.5, 'positive'))"),
    *("([180, 90], (1, 'negative'))", "([-180, -90], (-1.0, 'neutral'))"),
    *("([-0.1, 51.5], (1.01, 'positive'))", "([1d, 0x1p1], (Infinity, 'neutral'))"),
    *("([-0.1,\t51.5], (0.5, 'positive'))", "([-0.1, 51.5], (0.12345678, 'positive'))"),
]
_AREAS = [
    (1, "fence", -0.2287, 51.411, -0.0294, 51.5755, ["en"]),
    (2, "fence", -0.2287, 51.411, -0.0294, 51.5755, ["en", "en", None]),
    (3, None, -6.5, 49.9, 1.9, 55.9, None),
    (4, "world and beyond", -500.0, -500.0, 500.0, 500.0, []),
    (5, "spot", *CITY_POINT, *CITY_POINT, ["fr", "en"]),
    (6, "swapped", 0.0, 51.0, -1.0, 52.0, None),
    (7, "upside down", -1.0, 52.0, 0.0, 51.0, None),
    (8, "open", None, 51.0, 0.0, 52.0, None),
    (9, "on grid lines", -0.125, 51.5, 0.0, 51.5625, None),
    (10, "nobody", -1.0, 51.0, 1.0, 52.0, [None]),
]


def generate_tables(seed: int, size: int = 500) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    posts = _posts(rng, size)
    return {
        "posts": posts
        + _generate_last_hour_posts(posts)
        + _generate_post_clusters(Random(seed)),
        "feed_lines": [
            (n, *line) for n, line in enumerate(_generate_feed_lines(rng, size))
        ],
        "topic_messages": _generate_topic_messages(rng, size),
        "map_messages": [
            (n - 9, _generate_marker(rng), at(_time(rng))) for n in range(size)
        ],
        "board_pushes": [
            (n, at(_time(rng)), *_generate_board_push(rng)) for n in range(size // 5)
        ],
        "film_reviews": [
            (
                n - 20,
                _generate_text(rng),
                rng.choice(["pos", "pos", "pos", "neg", "neg", "POS", None]),
            )
            for n in range(size // 3)
        ],
        "lexicon": LEXICON,
        "areas": _AREAS,
    }


def _time(rng: Random) -> float:
    """Return a time in seconds on or near a tick, hour or day boundary, leaving one day empty."""
    day = rng.choice([0, 1, 3, 4])
    offset = rng.choice([0, 0, 0, -0.000001, 0.000001, 1, 2, 600, 900, 1800])
    return day * DAY + rng.choice([0, 1, 2, 5, 23]) * HOUR + offset


def _generate_text(rng: Random) -> str | None:
    if rng.random() < 0.05:
        return None
    return " ".join(rng.choices(_WORDS, k=rng.choice([0, 1, 3, 6, 12])))


def _posts(rng: Random, size: int) -> list[dict]:
    """Generate posts whose IDs may repeat with different content.

    Rows with the same `post_id` and `received_at` are exact duplicates.
    """
    posts_by_key: dict[tuple, dict] = {}
    posts = []
    for n in range(size):
        ts = _time(rng)
        grid_point = [rng.randrange(-15, -9) / 100, rng.randrange(5148, 5153) / 100]
        row = make_post(
            rng.randrange(-5, size // 2),
            (
                " ".join(f"#m{tag} good" for tag in range(n, 150))
                if n < 3
                else _generate_text(rng)
            ),
            ts,
            ts + rng.choice(_ARRIVAL_DELAYS),
            rng.choice(_AUTHORS),
            rng.choice([rng.choice(_POINTS), rng.choice(_POINTS), grid_point]),
            rng.choice(_RINGS),
            lang=rng.choice(["en"] * 8 + ["EN", "en-gb", "fr", None]),
            full_text=rng.choice([None, None, _generate_text(rng)]),
        )
        if row["place"]:
            row["place"]["full_name"] = rng.choice([None, "unknown", "Old Town"])
        first_row = posts_by_key.setdefault((row["post_id"], row["received_at"]), row)
        posts += [first_row] * rng.choice([1, 1, 1, 1, 2])
    return posts


def _generate_last_hour_posts(posts: list[dict]) -> list[dict]:
    """Generate geotagged posts near both bounds of the hour ending at the latest arrival."""
    latest_arrival = (max(row["received_at"] for row in posts) - at(0)).total_seconds()
    ages = (0, HOUR - 3, HOUR - 2, HOUR - 1, HOUR)
    return [
        make_post(
            10**12 + age, "good #a", 4 * DAY, latest_arrival - age, point=CITY_POINT
        )
        for age in ages
    ]


def _generate_post_clusters(rng: Random) -> list[dict]:
    """Generate post clusters in low-traffic hours and grid cells.

    The first two clusters are diagonally adjacent.
    """
    return [
        make_post(
            9000 + 100 * hour + n,
            _generate_text(rng),
            hour * HOUR,
            author=author,
            point=[x, 51 + x],
        )
        for hour, x in ((9, -0.01), (10, 0.0), (12, 0.0))
        for n, author in enumerate(rng.sample(_AUTHORS, 9))
    ]


def _generate_feed_lines(rng: Random, size: int) -> list[tuple]:
    post_lines = [
        (row["received_at"], to_json_payload(row, ensure_ascii=rng.random() < 0.5))
        for row in _posts(rng, size)
    ]
    return post_lines + [(at(_time(rng)), text) for text in _NON_POST_LINES * 3]


def _generate_topic_messages(rng: Random, size: int) -> list[tuple]:
    messages = [("posts_all", None, at(0)), ("posts_geo", b'{"text":"\xff"}', at(0))]
    for received_at, text in _generate_feed_lines(rng, size):
        value = (text + rng.choice(["", "\r\n"])).encode()
        for topic in rng.choices(["posts_all", "posts_geo", "other"], [5, 5, 1], k=2):
            lag = at(rng.choice([0, 0, 1, 600, 600.000001, 1200])) - at(0)
            messages.append((topic, value, received_at + lag))
    return [
        (n, topic, None, value, msg_ts)
        for n, (topic, value, msg_ts) in enumerate(messages)
    ]


def _generate_marker(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_MARKERS)
    random_point = [
        round(rng.uniform(-0.23, -0.02), 6),
        round(rng.uniform(51.4, 51.58), 6),
    ]
    lon, lat = rng.choice(
        [CITY_POINT, CITY_POINT, [-0.13, 51.51], [-0.2287, 51.411], random_point]
    )
    polarity = rng.choice(
        [-1.0, -0.6, -0.3, -0.2, -0.1, -0.1, 0.0, 0.1, 0.1, 0.2, 0.3, 0.9]
    )
    return f"([{lon}, {lat}], ({polarity}, '{rng.choice(_SENTIMENT_LABELS)}'))"


def _generate_board_push(rng: Random) -> tuple:
    endpoint = rng.choice(
        ["update_trending", "update_influencers"] * 3 + ["other", None]
    )
    length = rng.randrange(4)
    labels = rng.choices(["#a", "#b\n", '#"q"\\', "#é/😀", "\x1f", None], k=length)
    counts = rng.choices([0, -3, 2**62, None], k=length + (rng.random() < 0.1))
    return endpoint, *rng.choice(
        [(labels, counts)] * 8 + [(None, counts), (labels, None)]
    )
