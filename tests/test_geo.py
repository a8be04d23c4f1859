"""Test geolocation parsing, fetching, caching and enrichment. All responses are synthetic."""

import json
import random
import time

import pytest

from coursetrail.geo.cache import make_cached_resolver, geo_cache, update_geo_cache
from coursetrail.geo.resolve import (
    RESOLVED_SCHEMA,
    enrich_geo,
    build_location_lookup,
    parse_fallback_geo,
    parse_primary_geo,
    resolve_geo,
)
from tests.support.rows import collect_dict, make_source_df, collect_multiset

NULL_LOCATION = (None, None, None, None)
FULL_RESPONSE = (
    '{"country": "XA", "region": "North", "city": "\\u00c5by", "org": "Net"}'
)
VALID_FALLBACK_RESPONSE = '{"success": true, "country_code": "XB"}'


def make_responses_df(spark, bodies):
    rows = [{"ip": ip, "status": 200, "body": body} for ip, body in bodies.items()]
    return make_source_df(spark, "geo_primary", rows)


def addresses(spark, *ips):
    return spark.createDataFrame([(ip,) for ip in ips], "ip string")


def parsed(parser, spark, bodies):
    rows = parser(make_responses_df(spark, {body: body for body in bodies})).collect()
    return {row.ip: tuple(row[2:]) if row.source else None for row in rows}


def test_primary_response_must_be_single_json_object(spark):
    valid = {
        FULL_RESPONSE: ("XA", "North", "Åby", "Net"),
        '\n{"bogon": true}\n': NULL_LOCATION,
        '{"city": 7, "region": [1,2], "org": "", "country": null}': (
            None,
            "[1,2]",
            "7",
            "",
        ),
        '{"country": 1.50, "city" : -1e999, "org": "\\"city\\": 2.0"}': (
            ("1.50", None, "-1e999", '"city": 2.0')
        ),
    }
    invalid = [
        "",
        "null",
        "[]",
        "[{}]",
        "{bad",
        "{} x",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"city": 1.}', '{"city": 01.5}', '{"city": 1.5e}']
    expected = valid | dict.fromkeys(invalid)
    assert parsed(parse_primary_geo, spark, expected) == expected


def test_fallback_response_requires_boolean_success_and_prefers_isp(spark):
    expected = {
        '{"success": true, "connection": {"isp": "I", "org": "O"}}': (
            None,
            None,
            None,
            "I",
        ),
        '{"success": true, "connection": {"isp": "", "org": "O"}}': (
            None,
            None,
            None,
            "O",
        ),
        '{"connection": "{\\"isp\\": 1}", "success": true, "city": "B"}': (
            None,
            None,
            "B",
            None,
        ),
        '{"success": false}': None,
        '{"success": "true"}': None,
        '{"success": 1}': None,
        "{}": None,
    }
    assert parsed(parse_fallback_geo, spark, expected) == expected


def json_text(rng, depth):
    """Generate random JSON with unusual whitespace and numbers, and field-like keys and strings."""

    def pad(text):
        return rng.choice(["", " ", "\n\t"]) + text + rng.choice(["", " ", "\r"])

    scalars = ["1.50", "-0", "1E+2", "1e999", "7", "true", "null", '"1.50"', '"[é😀"']
    scalars += ['"\\"city\\":{,"', '"\\\\"', '""', "123456789012345678901234567890.0"]
    children = [
        pad(json_text(rng, depth - 1)) for _ in range(rng.randint(0, 3) if depth else 0)
    ]
    members = (
        pad(rng.choice(['"city"', '"isp"', '"}"'])) + ":" + value for value in children
    )
    return rng.choice(
        [rng.choice(scalars), f"[{','.join(children)}]", f"{{{','.join(members)}}}"]
    )


def test_non_string_values_are_preserved_verbatim(spark):
    def expected_value(text):
        return json.loads(text) if text[0] in '"n' else text

    rng = random.Random(1)
    primary_cases = {}
    fallback_cases = {}
    for _ in range(300):
        a, b, c, d, extra = (json_text(rng, 2) for _ in range(5))
        body = f'{{"x":{extra}, "country" : {a} ,"region":{b},"ci\\u0074y":{c},"org":\n{d}\n}} '
        primary_cases[body] = tuple(map(expected_value, (a, b, c, d)))
        body = f'{{"city":1.0,"connection":{{"org":{c},"isp":{d}}},"city":{a},"success":true}}'
        fallback_cases[body] = (
            None,
            None,
            expected_value(a),
            expected_value(d) or expected_value(c),
        )
    large_array = "[" + '"\\"", 1.0, ' * 20_000 + '"' + "\\n" * 50_000 + '"]'
    primary_cases[f'{{"city": {large_array}}}'] = None, None, large_array, None
    assert parsed(parse_primary_geo, spark, primary_cases) == primary_cases
    assert parsed(parse_fallback_geo, spark, fallback_cases) == fallback_cases


def test_fallback_applies_per_record_not_per_field(spark):
    primary = make_responses_df(spark, {"empty": "{}", "broken": "{bad"})
    fallback = make_responses_df(
        spark, dict.fromkeys(["empty", "broken", "unasked"], VALID_FALLBACK_RESPONSE)
    )
    ips = addresses(spark, "empty", "broken", "unasked", "lost")
    resolved = resolve_geo(ips, primary, fallback)
    assert sorted(collect_multiset(resolved, "ip", "source", "country")) == [
        ("broken", "fallback", "XB"),
        ("empty", "primary", None),
        ("lost", "none", None),
        ("unasked", "fallback", "XB"),
    ]
    assert collect_multiset(
        build_location_lookup(primary, fallback)
    ) == collect_multiset(resolved.where("source <> 'none'"))


def test_enrich_geo_uses_first_ip_column_and_replaces_location_columns(spark):
    ip_geo = build_location_lookup(
        make_responses_df(spark, {"a": FULL_RESPONSE, "": FULL_RESPONSE}),
        make_responses_df(spark, {}),
    )
    df = spark.createDataFrame(
        [("old", 1, "a", "b"), ("old", 2, "", "a"), ("old", 3, None, "a")],
        "City string, `n.o` int, Remote_IP string, ip string",
    )
    enriched = enrich_geo(df, ip_geo)
    assert enriched.columns == [
        "n.o",
        "Remote_IP",
        "country",
        "region",
        "city",
        "isp",
        "ip",
    ]
    expected = [
        (1, "a", "XA", "North", "Åby", "Net", "b"),
        (2, "", *NULL_LOCATION, "a"),
        (3, None, *NULL_LOCATION, "a"),
    ]
    assert sorted(enriched.collect()) == expected
    assert sorted(enrich_geo(enriched, ip_geo).collect()) == expected


def test_enrich_geo_is_noop_without_ip_column(spark):
    df = spark.range(1).selectExpr("'x' AS zip", "'kept' AS city")
    assert enrich_geo(df, spark.createDataFrame([], RESOLVED_SCHEMA)) is df


def test_cache_stores_failures_and_resolves_only_new_addresses(spark, tmp_path):
    resolver_calls = []

    def make_resolver(bodies):
        def resolve(ips):
            resolver_calls.append(sorted(row.ip for row in ips.collect()))
            return resolve_geo(
                ips, make_responses_df(spark, bodies), make_responses_df(spark, {})
            )

        return resolve

    cache = geo_cache(spark, str(tmp_path))
    update_geo_cache(cache, addresses(spark, "a"), make_resolver({}))
    cached_resolver = make_cached_resolver(
        make_resolver({"a": FULL_RESPONSE, "b": FULL_RESPONSE}), cache
    )
    for _ in range(2):
        resolved = cached_resolver(addresses(spark, "a", "b"))
        assert collect_dict(resolved, "ip", "source") == {"a": "none", "b": "primary"}
    assert resolver_calls == [["a"], ["b"]]
    assert collect_dict(cache.read(), "ip", "run_no") == {"a": 1, "b": 2}
