"""Test column expressions for hosts, URL components, timestamps and request headers."""

from datetime import date

from pyspark.sql.functions import lit, struct

from hoptally.functions import epoch, headers, urls
from tests.support import create_df


def assert_column_function_results(
    spark, column_fn, cases: dict, input_type: str = "string"
):
    df = create_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert dict(df.select("given", column_fn("given")).collect()) == cases


def test_host_of(spark):
    cases = {
        "direct": "DIRECT",
        "DIRECT": "INVALID",
        "direct x": "INVALID",
        "https://search.example/find": "search.example",
        "http://www.search.example/find": "search.example",
        "http://ww.search.example/find": "ww.search.example",
        "http://www.www.a.example": "www.a.example",
        "http://WWW.A.example/": "WWW.A.example",
        "http://a.example./": "a.example.",
        "http://a.example/x y|": "a.example",
        "http://someone@a.example:8080/x": "a.example",
        "http://a.example/é": "a.example",
        "//a.example/x": "a.example",
        "android-app://com.a.b": "com.a.b",
        "http://[::1]:80/": "[::1]",
        "http://10.1.2.3/": "10.1.2.3",
        "": "INVALID",
        " http://a.example/": "INVALID",
        "bare.example///?": "INVALID",
        "mailto:someone@a.example": "INVALID",
        "http://a_b.example/": "INVALID",
        "http://-a.example/": "INVALID",
        "http://bücher.example/": "INVALID",
        "http://a.example:port/": "INVALID",
        "http://a.example/%zz": "INVALID",
        "http://a.example/#a#b": "INVALID",
        "http://a.example/" + "x" * 90_000: "a.example",
        "http://a.example/" + "x" * 90_000 + "|": "INVALID",
    }
    assert_column_function_results(spark, urls.host_of, cases)


def test_query_parameter_returns_first_exact_match_before_fragment(spark):
    cases = {
        "http://a/?k=1&k=2": "1",
        "http://a/?xk=1&k=2#3": "2",
        "http://a/?x=?k=1": "",
        "http://a/&k=1?x": "",
        "http://a/#?k=1": "",
        "http://a/?" + "x&" * 50_000 + "k=far": "far",
    }
    assert_column_function_results(
        spark, lambda url: urls.query_parameter(url, "k"), cases
    )


def test_form_decoding_leaves_malformed_values_unchanged(spark):
    cases = {
        "a+b%20c%2Bd": "a b c+d",
        "%C3%A9%2541": "é%41",
        "%EF%BF%BD": "\ufffd",
        "a+%C3": "a+%C3",
        "a+%+1": "a+%+1",
        "100%": "100%",
    }
    assert_column_function_results(spark, urls.form_decoded, cases)


def test_time_grains(spark):
    cases = {
        1454210082106: (date(2016, 1, 31), 1454209200000, 1454210040000, 1454210082000),
        86_400_000: (date(1970, 1, 2), 86_400_000, 86_400_000, 86_400_000),
        86_399_999: (date(1970, 1, 1), 82_800_000, 86_340_000, 86_399_000),
        -1: (date(1969, 12, 31), -3_600_000, -60_000, -1000),
    }
    assert_column_function_results(
        spark, lambda ms: struct(*epoch.time_grains(ms).values()), cases, "bigint"
    )


def test_floor_to_multi_minute_interval(spark):
    cases = {899_999: 0, 900_000: 900_000, -1: -900_000}
    assert_column_function_results(
        spark, lambda ms: epoch.floor_to(ms, 15 * epoch.MINUTE_MS), cases, "bigint"
    )


def test_local_time_applies_dst_and_returns_null_for_unsupported_zones(spark):
    summer_ms = epoch.date_to_epoch_ms(date(2024, 7, 1))
    utc_offset_hours = {"Europe/Rome": 2, "America/St_Johns": -2.5, "Etc/GMT+5": -5}
    unsupported_zones = dict.fromkeys(
        ["europe/rome", "UTC", "+01:00", "", "No/Where", "SystemV/EST5", None]
    )
    assert_column_function_results(
        spark,
        lambda zone: (epoch.to_local_time_ms(lit(summer_ms), zone) - summer_ms)
        / epoch.HOUR_MS,
        {**utc_offset_hours, **unsupported_zones},
    )


def test_preferred_language(spark):
    cases = {
        "en-US,en;q=0.9": "en",
        "fr;q=0.5, DE-at;q=0.8, it;q=0.80": "de",
        "*,en_US,toolongname,es;q=0.1": "es",
        "de;q=0,fr;q=0.000": "und",
        "de;q=.5,fr;q=10,it-": "und",
        "": "und",
        None: "und",
    }
    assert_column_function_results(spark, headers.preferred_language, cases)


def test_device_and_browser(spark):
    cases = {
        "Skiff/1 (Mobile; Tablet; BOT)": ("robot", "Skiff"),
        "Skiff/1 Mobile Tablet": ("tablet", "Skiff"),
        "Two words/1 MOBILE": ("phone", "Two words"),
        "/1": ("desktop", ""),
        "bot": ("unknown", "unknown"),
        None: ("unknown", "unknown"),
    }
    assert_column_function_results(
        spark,
        lambda ua: struct(headers.classify_device(ua), headers.extract_browser(ua)),
        cases,
    )
