"""Test URL filters against a brute-force reference. All URLs and rules are synthetic."""

import random
import re
import time

import pytest
from pyspark.errors import SparkRuntimeException

from coursetrail.definitions import definition
from coursetrail.llm.queries import url_verdicts
from coursetrail.llm.url_filters import (
    find_candidate_rules,
    drop_blocked,
    index_rules,
    classify_urls,
)
from coursetrail.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    compile_rules,
    read_rules,
    create_rule_table,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_matches_sql,
    to_multiset,
    make_corpus_df,
    write_corpus,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://example.com?/en/",
    "http://example.com/en",
    "http://example.com/EN/",
    "HTTPS://WWW.Example.COM/en/a?b#c",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:8080/en/",
    "http://example.com.evil.org/en/",
    "http://a.org/example.com/en/",
    "http://a.org/?to=http://b.net/es/",
    "http://a.org#.net/es/",
    "x://É.K.net/fr/😀\n",
    "http://.net/es/",
    "http://casino.example.com/de/",
    "http://a.org/Best-CASINO_bonus",
    "http://a.org/occasinomics",
    f"http://{'a.' * 50_000}net/es/{'b/' * 100_000}",
]


def fits(rule, address):
    """Check whether a rule matches by tracking reachable positions after each pattern character."""
    pattern = rule.pattern
    if not rule.match_case:
        pattern, address = ascii_lower(pattern), ascii_lower(address)
    host_end = len(re.match("[^/?#]*", address)[0])
    positions = set(range(len(address) + 1))
    if pattern.startswith("||"):
        pattern, positions = pattern[2:], {0} | {
            n + 1 for n in range(host_end) if address[n] == "."
        }
    elif pattern.startswith("|"):
        pattern, positions = pattern[1:], {0}
    for char in pattern.removesuffix("|"):
        if char == "*":
            positions = set(
                range(min(positions, default=len(address) + 1), len(address) + 1)
            )
        elif char == "^":
            separators = {
                n for n, c in enumerate(address) if c.isascii() and not c.isalnum()
            }
            positions = {n + 1 for n in positions & separators} | positions & {
                0,
                len(address),
            }
        else:
            positions = {n + 1 for n in positions if address[n : n + 1] == char}
    return len(address) in positions if pattern.endswith("|") else bool(positions)


def reference_verdict(page_id, url, rules):
    address = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", address)[0]
    path = re.match("[^?#]*", address[len(host) :])[0]
    matching_rules = [
        rule for rule in rules if fits(rule, ascii_lower(host) + address[len(host) :])
    ]
    matching_rules.sort(
        key=lambda r: (r.priority, len(r.pattern), r.action == BLOCK, r.pattern)
    )
    pattern, verdict, priority, _ = (
        matching_rules[-1] if matching_rules else (None, ALLOW, None, None)
    )
    return page_id, ascii_lower(host), path, pattern, priority, verdict


def addresses(spark, *values):
    return spark.createDataFrame(list(zip(values)), "address string")


def test_url_verdicts_matches_sql_definition(spark, small_folder):
    verdicts_df = url_verdicts(spark, small_folder)
    assert_matches_sql(verdicts_df, small_folder, definition("url_verdicts"))
    assert len(to_multiset(verdicts_df.selectExpr("rule IS NULL", "verdict"))) == 4


@pytest.mark.parametrize("rows", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_handles_edge_case_urls_and_duplicate_rows(spark, tmp_path, rows):
    pages = [(n % 5 or None, url) for n, url in enumerate(rows)] * 2
    folder = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(url_verdicts(spark, folder), folder, definition("url_verdicts"))


@pytest.mark.parametrize("shuffled", [False, True])
def test_index_finds_all_matching_rules(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    symbols = [
        "a",
        "b",
        "ab",
        "A",
        "é",
        "1",
        ".",
        ".",
        "/",
        "/",
        "-",
        "?",
        "\\",
        "$",
        "(",
        "\n",
    ]

    def random_text(alphabet, min_symbols, max_symbols):
        return "".join(rng.choices(alphabet, k=rng.randint(min_symbols, max_symbols)))

    rules = [
        Rule(
            random_text("|", 0, 2)
            + random_text([*symbols, *"**^^|"], 2, 5)
            + random_text("|", 0, 1),
            rng.choice([ALLOW, BLOCK]),
            rng.randint(0, 3),
            rng.random() < 0.5,
        )
        for _ in range(400)
    ]
    pages = [(n, f"http://{random_text(symbols, 0, 9)}") for n in range(600)]
    rules_df = create_rule_table(spark, rules * 2)
    expected = [reference_verdict(*page, rules) for page in pages]
    assert to_multiset(
        classify_urls(make_corpus_df(spark, pages, "pages"), rules_df)
    ) == to_multiset(expected)
    samples = {random_text(symbols, 0, 9) for _ in range(300)}
    index_df = index_rules(compile_rules(rules_df), addresses(spark, *samples))
    matches_df = find_candidate_rules(addresses(spark, *samples), index_df).where(
        "regexp_like(address, regex)"
    )
    expected_matches = {
        (address, rule.pattern)
        for address in samples
        for rule in rules
        if fits(rule, address)
    }
    assert set(to_multiset(matches_df.select("address", "pattern"))) == expected_matches


def test_indexes_rule_by_rarest_token_with_fragment_fallback(spark):
    addresses_df = addresses(
        spark, "a.example.com/en/", "b.example.com/en/ads", "shop.com/en/adsense"
    )
    expected = {
        "||example.com/en/": "example",
        "||com/en/ads": "com",
        "/EN/Ads|": "ads",
        "^shop*/en/": "en",
        "sense": "*sense",
        "N/ADSE": "*/adse",
        "ad*se": "*se",
        "|*^": "",
    }
    rules_df = create_rule_table(
        spark, map(Rule, [*expected, "||unseen.com/", "adsensed"])
    )
    index_df = index_rules(compile_rules(rules_df), addresses_df)
    assert dict(index_df.select("pattern", "token").collect()) == expected


def test_large_rule_set_yields_only_relevant_candidates(spark, no_broadcasts):
    rules_df = spark.range(20_000).selectExpr(
        "'||site' || id || '.example.com/' AS pattern"
    )
    compiled_df = compile_rules(rules_df.selectExpr("pattern", "'block' AS action"))
    addresses_df = spark.range(10_000, 30_000).selectExpr(
        "'www.site' || id || '.example.com/' AS address"
    )
    assert (
        find_candidate_rules(
            addresses_df, index_rules(compiled_df, addresses_df)
        ).count()
        == 10_000
    )


def test_substring_rules_are_not_evaluated_on_every_url(spark, no_broadcasts):
    word_expr = "left(md5(string(id)), 12)"
    rules_df = spark.range(4000).selectExpr(
        f"{word_expr} AS pattern", "'block' AS action"
    )
    addresses_df = spark.range(2000, 6000).selectExpr(
        f"'a.example/x' || {word_expr} || 'y' AS address"
    )
    candidates_df = find_candidate_rules(
        addresses_df, index_rules(compile_rules(rules_df), addresses_df)
    )
    match_counts = to_multiset(candidates_df.selectExpr("regexp_like(address, regex)"))
    assert match_counts[True,] == 2000 and match_counts[False,] < 20


def test_fragments_support_unicode_and_newlines(spark):
    rules = [
        Rule(pattern)
        for pattern in ("😀", "b😀😀", "казино", "É", "\n", "😀*x😀yz😀😀")
    ]
    paths = [
        "a😀",
        "ab😀😀c",
        "онлайнказино24",
        "é",
        "aÉb",
        "a\nb",
        "😀ax😀yz😀😀",
        "?",
    ]
    pages = [(n, f"http://h/{path}") for n, path in enumerate(paths)]
    verdicts_df = classify_urls(
        make_corpus_df(spark, pages, "pages"), create_rule_table(spark, rules)
    )
    assert to_multiset(verdicts_df) == to_multiset(
        reference_verdict(*page, rules) for page in pages
    )


def test_wildcards_do_not_backtrack(spark):
    pages_df = make_corpus_df(spark, [(1, "http://" + "a." * 5000)], "pages")
    start_time = time.monotonic()
    assert (
        classify_urls(pages_df, create_rule_table(spark, [Rule("a*" * 12 + "b")]))
        .first()
        .verdict
        == ALLOW
    )
    assert time.monotonic() - start_time < 60


def test_reads_blocklist_and_drops_only_blocked_pages(spark, tmp_path):
    (tmp_path / "list.txt").write_text("! ads\n\n||ads.example^\n @@/ok|\t\r\n")
    allowed = [
        (1, "http://x.ads.example/ok"),
        (1, "http://bads.example/"),
        (None, None),
    ] * 2
    pages_df = make_corpus_df(
        spark,
        [*allowed, (1, "http://ads.example:81/"), (2, "ftp://ADS.example")],
        "pages",
    )
    rules_df = read_rules(spark, str(tmp_path))
    assert to_multiset(drop_blocked(pages_df, rules_df)) == to_multiset(
        make_corpus_df(spark, allowed, "pages")
    )
    assert drop_blocked(pages_df, rules_df, default=BLOCK).count() == 2


def test_handles_empty_tied_and_invalid_rules(spark):
    pages_df = make_corpus_df(spark, [(1, "http://a.example/")], "pages")
    empty_patterns_df = create_rule_table(spark, [Rule(None), Rule("")])
    assert classify_urls(pages_df, empty_patterns_df).collect() == [
        (1, "a.example", "/", None, None, ALLOW)
    ]
    tied_rules_df = create_rule_table(
        spark, [Rule("a.", ALLOW), Rule("a.", BLOCK, None, None), Rule("e/", ALLOW)]
    )
    assert classify_urls(pages_df, tied_rules_df).first()[3:] == ("a.", 0, BLOCK)
    with pytest.raises(SparkRuntimeException, match="neither allow nor block"):
        compile_rules(create_rule_table(spark, [Rule("a", "ignore")])).collect()
