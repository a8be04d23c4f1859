"""Allow or block pages by matching their URLs against rules.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
one literal token, the one that occurs in the fewest URLs. Joining a URL's tokens to this index
yields a few candidate rules, and only their regular expressions are evaluated.

A rule with no complete token is indexed by its rarest fragment (a short character n-gram). URLs are
split into fragments only at the widths that the rules need.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    concat,
    explode,
    explode_outer,
    ifnull,
    lit,
    regexp_extract,
    struct,
)

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.url_forms import canonicalize_url
from coursetrail.llm.url_rules import (
    ALLOW,
    BLOCK,
    FRAGMENT_MARK,
    ascii_lower,
    compile_rules,
    extract_fragments,
    tokens,
)
from coursetrail.operators.joins import (
    hybrid_join,
    is_broadcastable,
    key_bytes_sql,
    materialize_distinct_keys,
    salt_hot_keys,
)
from coursetrail.storage.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
)

_MATCH_ALL_TOKEN = ""
_RULE_COLUMNS = ("pattern", "action", "priority", "regex")
_PRECEDENCE_EXPR = (
    f"struct(priority, length(pattern), action = '{BLOCK}', pattern, action)"
)
_FRAGMENT_WIDTHS_EXPR = (
    f"collect_set(if(startswith(token, '{FRAGMENT_MARK}'), length(token) - 1, NULL))"
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and includes any port or user name.
    The path follows, up to ``?`` or ``#``. ``pattern`` and ``priority`` come from the winning rule,
    chosen by highest priority, then longest pattern, then block over allow, then the pattern that
    sorts last. If no rule matches, both are null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. URLs are never truncated. Ids
    are ignored: every row is returned, and identical URLs get identical verdicts. See
    :func:`~coursetrail.llm.url_rules.compile_rules` for the schema of ``rules``.

    If ``canonical`` is set, each URL first goes through :func:`~.url_forms.canonicalize_url`, so a
    port, user name or percent-encoding cannot be used to bypass a rule.
    """
    classified = _with_verdicts(
        pages.select("page_id", "url"), rules, default, canonical
    )
    return classified.select(
        "page.page_id", "host", "path", "pattern", "priority", "verdict"
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, unchanged. Only ``url`` is required."""
    classified = _with_verdicts(pages, rules, default, canonical)
    return classified.where(col("verdict") == ALLOW).select("page.*")


def compute_rule_usage(
    pages: DataFrame, rules: DataFrame, canonical: bool = False
) -> DataFrame:
    """Count the rows that each distinct rule matches (``fits``) and wins (``decides``).

    Use this to find overbroad, shadowed and unused rules before applying a list. Duplicate rows
    each count, and URLs are parsed as in :func:`classify_urls`. If rules differ only in
    ``match_case``, the case-insensitive one wins.
    """
    url = canonicalize_url("url") if canonical else col("url")
    with discarding_intermediates(pages.sparkSession) as retain:
        compiled_rules = materialize(compile_rules(rules))
        parsed_urls = pages.select(url.alias("url")).withColumns(_parse_url("url"))
        addresses = materialize(parsed_urls.groupBy("address").count())
        matches = materialize(
            find_candidate_rules(addresses, index_rules(compiled_rules, addresses))
            .where("regexp_like(address, regex)")
            .join(addresses, "address")
        )
        winner_sql = f"max_by(struct({', '.join(_RULE_COLUMNS)}), struct({_PRECEDENCE_EXPR}, regex))"
        winners = (
            matches.groupBy("address", "count")
            .agg(*named_exprs(rule=winner_sql))
            .select("rule.*", "count")
        )
        win_counts = winners.groupBy(*_RULE_COLUMNS).agg(
            *named_exprs(decides="sum(count)")
        )
        match_counts = matches.groupBy(*_RULE_COLUMNS).agg(
            *named_exprs(fits="sum(count)")
        )
        usage = compiled_rules.join(match_counts, list(_RULE_COLUMNS), "left").join(
            win_counts, list(_RULE_COLUMNS), "left"
        )
        return retain(
            materialize(usage.drop("regex", "tokens").fillna(0, ["fits", "decides"]))
        )


def index_rules(compiled_rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` in ``addresses``.

    Ties go to the longest token. A rule with a token that occurs in no address cannot match and is
    dropped. A rule with only wildcards and anchors is indexed by the empty token, which every URL
    looks up.
    """
    rule_tokens = compiled_rules.select(
        *_RULE_COLUMNS, explode_outer("tokens").alias("token")
    )
    (widths,) = rule_tokens.selectExpr(_FRAGMENT_WIDTHS_EXPR).first()
    token_counts = (
        addresses.select(explode(_address_tokens(widths)).alias("token"))
        .groupBy("token")
        .count()
        .join(materialize_distinct_keys(rule_tokens, ["token"]), "token", "left_semi")
    )
    sort_key_sql = (
        "struct(ifnull(count, 0) AS urls, -length(token) AS shortness, token)"
    )
    return (
        hybrid_join(rule_tokens, token_counts, "token")
        .groupBy(*_RULE_COLUMNS)
        .agg(*named_exprs(rarest=f"min({sort_key_sql})"))
        .where("rarest.urls > 0 OR rarest.token IS NULL")
        .select(
            ifnull("rarest.token", lit(_MATCH_ALL_TOKEN)).alias("token"), *_RULE_COLUMNS
        )
    )


def find_candidate_rules(addresses: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules indexed by any of its tokens.

    The index is broadcast if its measured size is small enough. Otherwise hot tokens are salted.
    """
    rule_index, metrics = materialize_with_metrics(
        rule_index, size=key_bytes_sql(rule_index.columns), widths=_FRAGMENT_WIDTHS_EXPR
    )
    lookup_token = explode(
        array_append(_address_tokens(metrics["widths"]), _MATCH_ALL_TOKEN)
    )
    probes = addresses.select("address", lookup_token.alias("token"))
    if is_broadcastable(metrics["size"]):
        return probes.join(broadcast(rule_index), "token")
    probes, rule_index = salt_hot_keys(probes, rule_index, "token", "address")
    return probes.join(rule_index, ["token", "_salt"]).drop("_salt")


def _address_tokens(fragment_widths: Iterable[int]) -> Column:
    fragments = (
        extract_fragments("address", width) for width in sorted(fragment_widths)
    )
    return concat(tokens("address"), *fragments)


def _with_verdicts(
    pages: DataFrame, rules: DataFrame, default: str, canonical: bool
) -> DataFrame:
    """Return each row as a ``page`` struct with its verdict, matching each distinct URL once."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}, not {default!r}")
    url = canonicalize_url("page.url") if canonical else col("page.url")
    page_urls = pages.select(struct("*").alias("page")).withColumn("url", url)
    page_urls = page_urls.withColumns(_parse_url("url"))
    with discarding_intermediates(pages.sparkSession) as retain:
        addresses = materialize(page_urls.select("address").distinct())
        rule_index = index_rules(materialize(compile_rules(rules)), addresses)
        winners = (
            find_candidate_rules(addresses, rule_index)
            .where("regexp_like(address, regex)")
            .groupBy("address")
            .agg(*named_exprs(rule=f"max({_PRECEDENCE_EXPR})"))
            .select("address", "rule.pattern", "rule.priority", "rule.action")
        )
        winners = retain(materialize(winners))
    pages_with_rules = hybrid_join(page_urls, winners, "address")
    return pages_with_rules.withColumn("verdict", ifnull("action", lit(default)))


def _parse_url(url_col: str) -> dict[str, Column]:
    pattern = r"(?s)://([^/?#]*)(([^?#]*).*)"
    url = ifnull(col(url_col).cast("string"), lit(""))
    host, after_host, path = (
        regexp_extract(url, pattern, group) for group in (1, 2, 3)
    )
    return {
        "host": ascii_lower(host),
        "path": path,
        "address": concat(ascii_lower(host), after_host),
    }
