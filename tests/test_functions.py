import json

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from tagtide.functions import text, times
from tagtide.functions.payloads import is_json_object, parse_payload, payload_root
from tests.support import utc_time, evaluate

TEXT_LIST_STRATEGY = st.lists(
    st.text("#aBΣİß3 \n\t\r\x0b .,!?:;-'(🙂", max_size=30), min_size=40, max_size=80
)


def assert_expression_results(spark, expression, cases: dict, sql_type: str = "string"):
    assert dict(zip(cases, evaluate(spark, expression, list(cases), sql_type))) == cases


def test_hashtags(spark):
    cases = {
        "#a,#b": ("#a#b",),
        "#a.b:c": ("#abc",),
        "a\n#B": ("#b",),
        "#a\t#b": ("#a\t#b",),
        "#a\r\n#b": ("#a\r", "#b"),
        "(#a) x#b": (),
        "# ##": ("#", "##"),
        "#no-deal #eu's": ("#no-deal", "#eu's"),
        "...#a #b… #a": ("#a", "#b…", "#a"),
        None: None,
    }
    assert_expression_results(spark, text.hashtags, cases)


def test_longest_sentence(spark):
    cases = {
        "Superb! The rest of the day was bad.": "The rest of the day was bad.",
        "So good. Too bad.": "So good.",
        " up 3.5\npoints \n": "up 3.5\npoints",
        "🙂🙂🙂. abcd.": "abcd.",
        " \t\n": None,
        None: None,
    }
    assert_expression_results(spark, text.longest_sentence, cases)


def test_longest_sentence_handles_large_text(spark):
    longest = "é" * 500_000 + "."

    assert evaluate(
        spark, text.longest_sentence, ["No. " * 100_000 + longest + " No." * 100_000]
    ) == [longest]


def test_cloud_terms(spark):
    assert_expression_results(
        spark,
        text.cloud_terms,
        {"#Stop-the-deal": ("#stop", "the", "deal"), "#eu's": ("#eu",), "#": ()},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(TEXT_LIST_STRATEGY)
def test_tokenization_matches_python_reference(spark, texts):
    def tokenize_in_python(value: str) -> tuple:
        tokens = regex.split("[ \n]", regex.sub("[,.!?:;]", "", value.lower()))
        sentences = regex.split(
            r"(?a)(?<=[.!?])\s+", value.strip(text.ASCII_WHITE_SPACE)
        )
        return (
            tuple(token for token in tokens if token.startswith("#")),
            tuple(word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", value)),
            tuple(filter(None, sentences)),
        )

    def tokenize_in_spark(column: str):
        return array(text.hashtags(column), text.words(column), text.sentences(column))

    assert evaluate(spark, tokenize_in_spark, texts) == [
        tokenize_in_python(value) for value in texts
    ]


def test_window_is_start_inclusive_and_labelled_by_end_time(spark):
    cases = {
        utc_time("00:01:00"): utc_time("00:02:00"),
        utc_time("00:01:59.999999"): utc_time("00:02:00"),
        times.EPOCH - times.MICROSECOND: times.EPOCH,
    }
    assert_expression_results(spark, times.window_end, cases, "timestamp")


def test_display_time_is_utc_even_in_session_timezone_dst_gap(spark):
    cases = {
        utc_time("08:05:00.9", day=3): "Mon Mar 03 08:05:00 UTC 2025",
        utc_time("02:30:00", day=9): "Sun Mar 09 02:30:00 UTC 2025",
    }
    assert_expression_results(spark, times.display_time, cases, "timestamp")


def test_parse_created_at(spark):
    cases = {
        "Mon Mar 10 20:19:24 +0200 2025": utc_time("18:19:24"),
        "Fri Mar 10 20:19:24 -0530 2025": utc_time("01:49:24", day=11),
        "Sun Feb 30 10:00:00 +0000 2025": None,
        "Mon Mar 10 24:00:00 +0000 2025": None,
        "Mon Mar 10 20:19:24 +0200 2025\n": None,
        "2025-03-10T20:19:24Z": None,
        "": None,
    }
    assert_expression_results(spark, times.parse_created_at, cases)


def test_parse_iso_time(spark):
    cases = {
        "2025-03-10": utc_time("00:00:00"),
        "2025-03-10T07": utc_time("07:00:00"),
        "2025-03-10T07:08+01": utc_time("06:08:00"),
        "2025-03-10T07:08:09,5-0130": utc_time("08:38:09.5"),
        "2025-03-10T07:08:09.123456789Z": utc_time("07:08:09.123456"),
        "2025-03-10-02:00": utc_time("02:00:00"),
        "2025-02-30": None,
        "2025-03": None,
        "pending": None,
    }
    assert_expression_results(spark, times.parse_iso_time, cases)


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    # These payloads are deliberately invalid.
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
    ]
    cases = {
        "{}": True,
        ' \n{"a": [1]}\t': True,
        **dict.fromkeys(invalid_payloads, False),
    }
    assert_expression_results(
        spark, lambda payload: is_json_object(payload, parse_payload(payload)), cases
    )


def test_json_types_are_strict(spark):
    values = ["42", 42, -42.9, 2**63, True, None, [42], {"a": 42}]

    def extract_values(accessor: str) -> list:
        payloads = [json.dumps({"a": value}) for value in values]
        return evaluate(
            spark,
            lambda column: getattr(
                payload_root(parse_payload(column))["a"], accessor
            )(),
            payloads,
        )

    assert extract_values("string") == ["42", None, None, None, None, None, None, None]
    assert extract_values("integer") == [None, 42, None, None, None, None, None, None]
    assert extract_values("truncated_number") == [
        None,
        42,
        -42,
        None,
        None,
        None,
        None,
        None,
    ]
