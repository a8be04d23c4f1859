"""Test URL canonicalization, host lists and rule usage. All URLs and rules are synthetic."""

import random
import re
from collections import Counter

from coursetrail.llm.url_filters import drop_blocked, compute_rule_usage
from coursetrail.llm.url_forms import canonicalize_url
from coursetrail.llm.url_rules import ALLOW, BLOCK, Rule, read_hosts, create_rule_table
from tests.llm.corpus import ascii_lower, to_multiset, make_corpus_df
from tests.llm.test_url_filters import EDGE_CASE_URLS, fits


def percent_decode(text):
    def decode_unreserved(match):
        character = chr(int(match[1], 16))
        return character if re.fullmatch("[A-Za-z0-9._~-]", character) else match[0]

    return re.sub("%([0-9A-Fa-f]{2})", decode_unreserved, text)


def reference_canonical_url(url):
    if url is None or "://" not in url:
        return url
    scheme, _, rest = url.partition("://")
    rest, query_sep, query = rest.partition("#")[0].partition("?")
    host, _, path = rest.partition("/")
    host = percent_decode(re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2])).rstrip(".")
    resolved = []
    segments = percent_decode(path).split("/")
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    resolved += [""] * (segments[-1] in ("", ".", ".."))
    return f"{ascii_lower(scheme)}://{ascii_lower(host)}/{'/'.join(resolved)}{query_sep}{percent_decode(query)}"


def test_canonicalize_url_matches_reference(spark):
    rng = random.Random(1)
    symbols = [
        *"aBÉ😀.////?#@:8%\n",
        "..",
        "/../",
        "/./",
        "%2e",
        "%2F",
        "%41",
        "%7e",
        "%25",
        "://",
    ]
    urls = [
        f"Http://{''.join(rng.choices(symbols, k=rng.randint(0, 14)))}"
        for _ in range(5000)
    ]
    pages = list(enumerate([*EDGE_CASE_URLS, *urls, f"http://a/{'b/../' * 20_000}c"]))
    actual_df = make_corpus_df(spark, pages, "pages").select(
        "page_id", canonicalize_url("url")
    )
    assert dict(actual_df.collect()) == {
        page_id: reference_canonical_url(url) for page_id, url in pages
    }


def test_canonicalization_prevents_host_blocklist_bypass(spark, tmp_path):
    lines = [
        "# hosts",
        "",
        "0.0.0.0 Ads.example spam.test # two",
        "::1\tv6.test",
        "*.wild.test.",
    ]
    (tmp_path / "hosts").write_text(
        "\r\n".join([*lines, "192.0.2.7 # an address by itself"])
    )
    rules_df = read_hosts(spark, str(tmp_path)).union(
        create_rule_table(spark, [Rule("||site.test/bad/")])
    )
    assert rules_df.count() == 6
    obfuscated = [
        "ads.example",
        "u:p@ads.example/",
        "ADS.example.:81/x",
        "%61ds.example?q",
    ]
    obfuscated += ["site.test/ok/../bad/", "site.test//%62ad/x"]
    blocked = ["x.spam.test/", "v6.test/", "a.wild.test/", "192.0.2.7/"]
    allowed = [
        "ads.example.org/",
        "bads.example/",
        "ads.example@good.test/",
        "0.0.0.0/",
    ]

    def make_pages_df(addresses):
        return make_corpus_df(
            spark,
            [(None, None), *((1, f"http://{address}") for address in addresses)],
            "pages",
        )

    pages_df = make_pages_df(obfuscated + blocked + allowed)
    assert to_multiset(drop_blocked(pages_df, rules_df, canonical=True)) == to_multiset(
        make_pages_df(allowed)
    )
    assert to_multiset(drop_blocked(pages_df, rules_df)) == to_multiset(
        make_pages_df(obfuscated + allowed)
    )


def test_rule_usage_matches_brute_force_reference(spark, no_broadcasts):
    rng = random.Random(2)

    def random_text(alphabet, min_symbols, max_symbols):
        return "".join(rng.choices(alphabet, k=rng.randint(min_symbols, max_symbols)))

    def precedence_key(rule):
        return (
            rule.priority,
            len(rule.pattern),
            rule.action,
            rule.pattern,
            not rule.match_case,
        )

    patterns = [
        random_text("|", 0, 2) + random_text("abc./*^", 2, 4) for _ in range(60)
    ]
    rules = {
        Rule(pattern, rng.choice([ALLOW, BLOCK]), rng.randint(0, 1))
        for pattern in patterns
    }
    rules |= {
        Rule("unseen"),
        Rule("ab", priority=2),
        Rule("ab", priority=2, match_case=True),
    }
    addresses = [random_text("abc./", 0, 7) for _ in range(400)] + ["a.b/c"] * 200
    matches_per_url = [
        [rule for rule in rules if fits(rule, address)] for address in [*addresses, ""]
    ]
    match_counts = Counter(rule for matches in matches_per_url for rule in matches)
    decision_counts = Counter(
        max(matches, key=precedence_key) for matches in matches_per_url if matches
    )
    pages_df = make_corpus_df(
        spark,
        [*((1, f"http://{address}") for address in addresses), (None, None)],
        "pages",
    )
    rules_df = create_rule_table(spark, [*rules] * 2)
    assert to_multiset(compute_rule_usage(pages_df, rules_df)) == to_multiset(
        (*r, match_counts[r], decision_counts[r]) for r in rules
    )
    zero_usage_df = compute_rule_usage(
        make_corpus_df(spark, [], "pages"), rules_df, canonical=True
    )
    assert to_multiset(zero_usage_df) == to_multiset((*rule, 0, 0) for rule in rules)
