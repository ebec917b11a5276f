"""Test column expressions with hand-computed cases and property-based inputs."""

import json
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import basic, clock, geo, polarity, text, wire
from postpulse.operators.markers import decode_feed
from postpulse.settings import CITY_FENCE, Box
from tests.rows import CITY_POINT, CITY_RING, create_df, make_post, values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, column_fn, inputs, input_type="STRING"):
    """Apply a column function to each input and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"n INT, value {input_type}")
    return [
        row[1] for row in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def check(spark, column_fn, cases, input_type="STRING"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, input_type)))
        == cases
    )


def test_tokens_preserve_case_and_punctuation_and_split_only_on_spaces(spark):
    cases = {
        "Go #Café 😀#emoji": ["#Caf", "#emoji"],
        "#a  #a #A #a,": ["#a", "#a", "#A", "#a,"],
        "x\n#hidden #one\n#two": ["#one\n#two"],
        "# @ #日本 ## a@example.com": ["##"],
        "RT @bob: hi @bob": ["@bob:", "@bob"],
        "": [],
        None: None,
    }
    check(spark, text.tokens, cases)


@few_examples
@given(texts=st.lists(st.text("#@ \n\taZ_'é😀\x00\x7f\x80"), min_size=40, max_size=60))
def test_cleaning_and_tokenization_match_python_reference(spark, texts):
    def apply_text_functions(value):
        stripped_twice = text.strip_non_ascii(text.strip_non_ascii(value))
        return F.struct(stripped_twice, text.tokens(value), text.extract_words(value))

    for raw, actual in zip(
        texts, evaluate_column_function(spark, apply_text_functions, texts)
    ):
        cleaned = raw.encode("ascii", "ignore").decode()
        tokens = [
            word
            for word in cleaned.split(" ")
            if word[1:] and word.startswith(("#", "@"))
        ]
        assert tuple(actual) == (
            cleaned,
            tokens,
            re.findall("[a-z']+", cleaned.lower()),
        )


def test_account_names_lowercase_only_ascii(spark):
    check(spark, text.account_name, {"AnN_1": "ann_1", "ÉMILE": "Émile", None: None})
    check(spark, text.mentioned_accounts, {"@Ab: @ab's a@b @@c @ @-": ["ab", "ab"]})


def test_hashtag_spellings_respect_unicode_word_boundaries(spark):
    cases = {
        "#Café, (#日本) #a#b x#y ##c 𝐀#no 😀#yes #": ["Café", "日本", "a", "c", "yes"]
    }
    check(spark, text.hashtag_spellings, cases)
    check(spark, text.unicode_lower, {"CAFÉ": "café", "ΟΔΟΣ": "οδος", "TITLE": "title"})


@few_examples
@given(pairs=st.lists(st.tuples(*[st.lists(st.sampled_from("abc"))] * 2), min_size=30))
def test_multiset_intersection_size_matches_python_reference(spark, pairs):
    pair_type = "STRUCT<a: ARRAY<STRING>, b: ARRAY<STRING>>"
    actual = evaluate_column_function(
        spark,
        lambda pair: text.multiset_intersection_size(pair.a, pair.b),
        pairs,
        pair_type,
    )
    assert actual == [(Counter(a) & Counter(b)).total() for a, b in pairs]


def test_floor_div_and_round_div(spark):
    large_int = 2**60 - 1
    check(
        spark,
        lambda n: basic.floor_div(n, 2),
        {-3: -2, 3: 1, large_int: large_int // 2},
        "BIGINT",
    )
    check(
        spark,
        lambda n: basic.round_div(n, F.lit(10)),
        {-15: -2, -14: -1, 15: 2},
        "BIGINT",
    )


def test_next_window_end_is_strictly_later_and_days_are_utc(spark):
    def to_window_end(micros):
        return F.unix_seconds(clock.next_window_end(F.timestamp_micros(micros)))

    def to_utc_day(micros):
        return clock.utc_day(F.timestamp_micros(micros)).cast("string")

    check(spark, to_window_end, {-1: 0, 0: 2, 1_999_999: 2, 2_000_000: 4}, "BIGINT")
    check(spark, to_utc_day, {-1: "1969-12-31", 0: "1970-01-01"}, "BIGINT")


def test_polarity_is_rounded_before_applying_strict_class_thresholds(spark):
    cases = {
        0.605: "very positive",
        0.604: "positive",
        0.105: "positive",
        0.104: "neutral",
        -0.1: "neutral",
        -0.105: "negative",
        -0.6: "negative",
        -0.61: "very negative",
        None: None,
    }
    check(
        spark,
        lambda p: polarity.sentiment_class(polarity.rounded_polarity(p)),
        cases,
        "DOUBLE",
    )
    check(
        spark,
        polarity.rounded_polarity,
        {1 / 8: 0.13, 3 / 40: 0.08, -1 / 8: -0.13},
        "DOUBLE",
    )


def test_place_centre_requires_four_corners_and_ignores_extras(spark):
    rings = [
        CITY_RING,
        [*CITY_RING, [9.0, 9.0]],
        CITY_RING[:3],
        [*CITY_RING[:3], [0.0]],
        None,
    ]
    posts_df = create_df(
        spark, "posts", [make_post(n, ring=ring) for n, ring in enumerate(rings)]
    )
    centres = [
        row[1:]
        for row in values(posts_df.select("post_id", *geo.place_centre().named()))
    ]
    assert centres == [(-0.125, 51.5)] * 2 + [(None, None)] * 3


def test_geofence_prefers_point_over_place_and_includes_boundary(spark):
    posts = [
        make_post(1, point=[-0.2287, 51.411]),
        make_post(2, point=[0.0, 51.5], ring=CITY_RING),
        make_post(3, ring=CITY_RING),
        make_post(4, point=[0.0], ring=CITY_RING),
        make_post(5),
    ]
    filtered_df = create_df(spark, "posts", posts).filter(geo.in_geofence(CITY_FENCE))
    assert values(filtered_df, "post_id") == [(1,), (3,), (4,)]


def test_cell_index_assigns_boundary_to_higher_cell(spark):
    cases = {
        -0.1276: -13,
        -0.13: -13,
        -0.1300004: -13,
        -0.1300005: -14,
        51.51: 5151,
        0.29: 29,
    }
    check(spark, geo.cell_index, cases, "DOUBLE")
    assert geo.cell_range(CITY_FENCE) == Box(-23, 5141, -3, 5157)


def test_distances_and_tiles(spark):
    def make_position(lon, lat):
        return geo.Position(F.lit(lon), F.lit(lat))

    result_df = spark.range(1).select(
        geo.distance_m(make_position(0.0, 0.0), make_position(0.0, 1.0)),
        geo.distance_m(make_position(0.0, 10.0), make_position(180.0, -10.0)),
        *geo.tile_columns(make_position(*CITY_POINT), 11),
        *geo.tile_columns(make_position(180.0, -90.0), 11),
    )
    assert tuple(result_df.first()) == pytest.approx(
        (111_194.93, 20_015_087, 1023, 681, 2047, 2047)
    )


def test_parse_json_object_accepts_exactly_one_object(spark):
    # The invalid payloads are synthetic.
    valid = ['{"id":1}', ' {"id":1}\r\n', "{}", '{"id":"wrong type"}', '{"_last":true}']
    invalid = [
        "",
        "null",
        "[]",
        '[{"id":1}]',
        '{"id":1',
        '{"id":1} x',
        "{},{}",
        "{}]",
        "{'id':1}",
    ]
    cases = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys([*invalid, '{"id":NaN}', None], False),
    }
    check(
        spark,
        lambda value: wire.parse_json_object(value, "id: BIGINT").isNotNull(),
        cases,
    )


def test_number_formatting_and_parsing(spark):
    format_cases = {
        1.0: "1.0",
        0.6: "0.6",
        -5e-05: "-0.00005",
        -4e-07: "0.0",
        5e-07: "0.000001",
    }
    check(spark, wire.decimal_text, {**format_cases, 1e10: "10000000000.0"}, "DOUBLE")
    invalid_cases = dict.fromkeys(
        ["None", "nan", "", ".", "1d", "1\n", "Infinity", "0x1p1"]
    )
    check(
        spark,
        wire.parse_number,
        {"51.": 51.0, "-5e-05": -5e-05, "+.5": 0.5, **invalid_cases},
    )


@pytest.mark.parametrize("wire_format", ["tuple", "json"])
@few_examples
@given(
    points=st.lists(st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=20)
)
def test_feed_encoding_round_trips(spark, wire_format, points):
    rows = [(lon, lat, -0.78, "very negative") for lon, lat in points]
    feed_df = spark.createDataFrame(rows, list(wire.FEED_FIELDS))
    messages_df = feed_df.select(wire.encode_feed(wire_format).alias("msg_value"))
    decoded_df = decode_feed(messages_df, wire_format)
    assert values(decoded_df.filter("is_marker"), *wire.FEED_FIELDS) == sorted(rows)


def test_sse_and_json_message_formats(spark):
    feed_df = spark.createDataFrame(
        [(*CITY_POINT, 0.78, "very positive")], list(wire.FEED_FIELDS)
    )
    frame_text, json_text = feed_df.select(
        wire.encode_sse_frame(wire.encode_feed("tuple")), wire.encode_feed("json")
    ).first()
    assert frame_text == "data:([-0.1276, 51.5072], (0.78, 'very positive'))\n\n"
    assert json.loads(json_text) == feed_df.first().asDict()
