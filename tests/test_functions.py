"""Test the tag, JSON and time column functions against hand-computed values."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col, to_json

from tagtide.functions import article, jsontext, tags, utc
from tagtide.operators import messages
from tests.support import create_df


def assert_maps(spark, column_fn, cases):
    """Assert that `column_fn` maps each input string in `cases` to its expected output."""
    df = create_df(spark, "text string", [(text,) for text in cases])
    results = (
        df.select("text", column_fn(col("text")).alias("result")).toArrow().to_pydict()
    )
    assert dict(zip(results["text"], results["result"])) == cases


def test_tags_as_written_preserves_case_and_most_whitespace(spark):
    cases = {
        **{None: [], "": [], ",": [], "a": ["a"], " ": [" "], " a": [" a"]},
        **{
            "a, b": ["a", "b"],
            "a,,b,": ["a", "b"],
            "a, a": ["a", "a"],
            "A ,b": ["A ", "b"],
        },
        **{"a,\t\n\v\f\r b": ["a", "b"], "a,\xa0b": ["a", "\xa0b"]},
    }
    assert_maps(spark, tags.as_written, cases)


def test_tag_set_lowercases_trims_and_deduplicates(spark):
    cases = {
        None: [],
        " , \x00": [],
        "A ,a,\x01b c\x1f": ["a", "b c"],
        "ΟΔΟΣ,Σ,İ": ["οδος", "σ", "i̇"],
        "é,é,\xa0é": ["é", "é", "\xa0é"],
    }
    assert_maps(spark, tags.tag_set, cases)


def test_as_integer_accepts_only_64_bit_integer_literals(spark):
    cases = {"7": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(2**63): None}
    cases |= dict.fromkeys(["7.0", "7e0", '"7"', "true", "null", "[7]", "07"])
    assert_maps(spark, lambda text: jsontext.as_integer(jsontext.parse(text)), cases)


def test_json_round_trip_keeps_decimal_point_on_whole_numbers(spark):
    cases = {
        '{"a": 1.0, "b": [2.00, 1.05, 3.0e1, 4]}': '{"a":1.0,"b":[2.0,1.05,30.0,4]}',
        '["v1.0, \\" 2.0]", 3.0]': '["v1.0, \\" 2.0]",3.0]',
        "[1.0.0]": None,
    }
    assert_maps(spark, lambda text: to_json(jsontext.parse(text)), cases)


def test_verbatim_round_trip_preserves_literals_and_rejects_malformed_json(spark):
    unchanged = [
        *("[1.50,-0.0,1E+2,1e400,9007199254740993.0,-7]", "9" * 39, '"1.5 \\" 2.5"'),
        *('{"\\uDC00":"\\ud83d x\\ude00"}', '"\\\\ud83d"', '"\\ue000n1"'),
        '["' + 'x \\" 1.0 \\ud800' * 50_000 + '",' + "1.50," * 50_000 + "2]",
    ]
    cases = {text: text for text in unchanged}
    cases |= {
        '"\\ud83d\\ude00"': '"😀"',
        '"\ue000u0041"': '"\\ue000u0041"',
        "[1] 2.5": "[1]",
    }
    cases |= dict.fromkeys(
        ["[1.0.0]", "[01.5]", "[1.]", "[-]", "{1.5:2}", "[1e]", '"\\\ue000"']
    )
    assert_maps(
        spark,
        lambda text: jsontext.serialize_verbatim(jsontext.parse_verbatim(text)),
        cases,
    )


def test_split_stream_tags_strips_whitespace_around_commas(spark):
    cases = {
        **{
            '{"tags":"a, b"}': ["a", "b"],
            '{"tags":" a \\t,\\nb ,,"}': [" a", "b", "", ""],
        },
        **{
            '{"tags":""}': [],
            '{"tags":null}': [],
            "{}": [],
            '{"tags":["a, b"]}': ["a, b"],
        },
    }
    assert_maps(
        spark, lambda text: article.split_stream_tags(jsontext.parse(text)), cases
    )


def test_large_document_is_parsed_without_truncation(spark):
    text = '{"a":"' + 'x \\" 1.0 ' * 100_000 + '","b":[' + "1.5," * 100_000 + "2.0]}"
    assert_maps(spark, lambda column: to_json(jsontext.parse(column)), {text: text})


def test_parse_instant_accepts_only_valid_timestamps_in_strict_format(awkward_spark):
    cases = {"2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)}
    cases |= dict.fromkeys(
        ["2023-02-29T00:00:00Z", "2024-01-01T00:00:60Z", "2024-01-01", ""]
    )
    cases |= dict.fromkeys([" 2024-01-01T00:00:00Z", "2024-01-01t00:00:00z"])
    cases["0000-01-01T00:00:00Z"] = None
    assert_maps(awkward_spark, utc.parse_instant, cases)


def test_utc_functions_ignore_session_time_zone(awkward_spark):
    # The first wall-clock time falls in a DST gap in the session time zone.
    formatted = {
        "2024-10-06T02:15:00Z": "2024-10-06 02:15:00 UTC",
        "1969-12-31T23:59:59Z": "1969-12-31 23:59:59 UTC",
    }
    assert_maps(
        awkward_spark,
        lambda text: utc.format_timestamp(utc.parse_instant(text)),
        formatted,
    )
    week_starts = {
        "2024-10-06T23:00:00Z": date(2024, 9, 30),
        "1969-12-31T23:59:59Z": date(1969, 12, 29),
    }
    assert_maps(
        awkward_spark,
        lambda t: utc.week_start(utc.to_date(utc.parse_instant(t))),
        week_starts,
    )


def test_with_tags_returns_tags_and_reject_reasons(spark):
    # The malformed messages are synthetic test data.
    cases = {
        '{"tag_list":["A"," b "]}': (["a", "b"], None),
        '{"tags":"A , b,,"}': (["a", "b"], None),
        '{"tag_list":["a","b"],"tags":"a, b"}': (["a", "b", "a", "b"], None),
        '{"tag_list":["a,b"],"tags":["c,d"]}': (["a,b", "c,d"], None),
        '{"tags":42} trailing text': (["42"], None),
        '{"tags":null}': ([], None),
        '{"tag_list":null,"tags":"a"}': ([], "tag_list_not_array"),
        '{"tag_list":["a",null],"tags":"a"}': ([], "tag_list_element"),
        '[{"tags":"a"}]': ([], "not_object"),
        '{"tags":"a","tags":"b"}': ([], "invalid_json"),
        "{'tags':'a'}": ([], "invalid_json"),
        "1 2": ([], "invalid_json"),
        None: ([], "invalid_json"),
    }
    tagged_df = messages.with_tags(
        create_df(spark, "msg_value string", [(text,) for text in cases])
    )
    rows = tagged_df.select("msg_value", "tags", "reject_reason").collect()
    assert {row.msg_value: (row.tags, row.reject_reason) for row in rows} == cases


def test_with_tags_deduplicates_tags_per_message(spark):
    messages_df = create_df(
        spark, "msg_value string", [('{"tag_list":["a","B"],"tags":"b, a, c"}',)]
    )
    assert messages.with_tags(messages_df, dedupe=True).select("tags").first().tags == [
        "a",
        "b",
        "c",
    ]
