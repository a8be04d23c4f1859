"""URL filtering rules, compiled to regular expressions and literal tokens.

Patterns are matched against a URL's *address*: the ASCII-lowercased host and everything after it.
The syntax follows the common browser blocklists:

==========  ======================================================================================
``||``      at the start: anchors to the start of the host or of any of its labels
``|``       at the start or end: anchors to the start or end of the address
``*``       wildcard: any sequence of characters
``^``       separator: a non-alphanumeric ASCII character, or either end of the address
==========  ======================================================================================

For example, ``||example.com/en/`` matches that host and its subdomains if the path starts with
``/en/``, and ``^casino^`` matches any address containing that whole word. Compilation uses only
column expressions, so the cluster can process millions of rules like any other table.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    ifnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    startswith,
    substring_index,
    transform,
    translate,
    when,
)

from coursetrail.functions.columns import ColumnOrName

ALLOW, BLOCK = "allow", "block"
HOST_ANCHOR = "||"
FRAGMENT_MARK = "*"

_RULE_SCHEMA = "pattern string, action string, priority int, match_case boolean"
_FRAGMENT_WIDTHS = (5, 4, 3, 2, 1)
_HOSTS_IP_PATTERN = r"\A\s*(?:[0-9.]+|\S*:\S*)\s+(?=\S)"

# Token delimiters: all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TOKEN_PATTERN = f"[^{_SEPARATORS}]++"
_DELIMITED_TOKEN_PATTERN = f"(?<=[{_SEPARATORS}])(?<![*]){_TOKEN_PATTERN}(?![*])"


class Rule(NamedTuple):
    """An action for URLs that match a pattern. Higher-priority rules take precedence."""

    pattern: str
    action: str = BLOCK
    priority: int = 0
    match_case: bool = False


def make_site_rule(action: str, host: str, path: str = "/", priority: int = 0) -> Rule:
    """Build a rule for a host and its subdomains, with ``path`` as a case-sensitive prefix."""
    return Rule(f"{HOST_ANCHOR}{host.lower()}{path}", action, priority, match_case=True)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a single-partition DataFrame from the given rules."""
    return spark.createDataFrame(
        [tuple(rule) for rule in rules], _RULE_SCHEMA
    ).coalesce(1)


def read_rules(spark: SparkSession, path: str, priority: int = 0) -> DataFrame:
    """Read block rules from text files with one pattern per line.

    Lines starting with ``@@`` are exceptions: allow rules that take precedence over the other
    lines. Blank lines and lines starting with ``!`` are skipped.
    """
    lines = spark.read.text(path).selectExpr("btrim(value, ' \\t') AS line")
    return (
        lines.where("line <> '' AND NOT startswith(line, '!')")
        .withColumn("exception", startswith("line", lit("@@")))
        .selectExpr(
            "if(exception, substr(line, 3), line) AS pattern",
            f"if(exception, '{ALLOW}', '{BLOCK}') AS action",
            f"{priority} + int(exception) AS priority",
            "false AS match_case",
        )
    )


def read_hosts(
    spark: SparkSession, path: str, action: str = BLOCK, priority: int = 0
) -> DataFrame:
    """Read domain lists or hosts files into one rule per host, covering its subdomains too.

    Each line lists hostnames, optionally preceded by an IP address, and ``#`` starts a comment.
    The rules expect a path, so canonicalize URLs before matching.
    """
    entry = regexp_replace(
        ascii_lower(substring_index("value", "#", 1)), _HOSTS_IP_PATTERN, ""
    )
    names = explode(regexp_extract_all(entry, lit(r"\S+"), 0)).alias("name")
    hosts = spark.read.text(path).select(names).selectExpr("btrim(name, '*.') AS host")
    return hosts.where("host <> ''").select(
        concat(lit(HOST_ANCHOR), "host", lit("/")).alias("pattern"),
        lit(action).alias("action"),
        lit(priority).alias("priority"),
        lit(False).alias("match_case"),
    )


def compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add their ``regex`` and the ``tokens`` a matching URL must contain.

    ``rules`` requires ``pattern`` and ``action``; ``priority`` and ``match_case`` are optional.
    Rules without a pattern are dropped, and an unknown action fails the job. A pattern such as
    ``banner`` can match mid-word, so it uses its longest n-grams from :func:`extract_fragments`.
    """
    defaults = {"priority": lit(0), "match_case": lit(False)}
    overrides = {
        name: ifnull(name, defaults[name]) for name in defaults if name in rules.columns
    }
    error_message = concat(
        lit(f"This rule is neither {ALLOW} nor {BLOCK}: "), "pattern"
    )
    action = when(col("action").isin(ALLOW, BLOCK), col("action"))
    return (
        rules.where("pattern <> ''")
        .withColumns(
            defaults
            | overrides
            | {"action": action.otherwise(raise_error(error_message))}
        )
        .select(*Rule._fields)
        .distinct()
        .withColumns({"regex": _build_regex(), "tokens": _extract_literal_tokens()})
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: ColumnOrName, pattern: str = _TOKEN_PATTERN) -> Column:
    """Return the distinct ASCII-lowercased tokens in ``text``."""
    return array_distinct(regexp_extract_all(ascii_lower(text), lit(pattern), 0))


def extract_fragments(text: ColumnOrName, width: int) -> Column:
    """Return distinct literal ``width``-character n-grams, lowercased and prefixed with ``*``."""
    ngrams = regexp_extract_all(ascii_lower(text), lit(f"(?=([^*^]{{{width}}}))"), 1)
    return transform(
        array_distinct(ngrams), lambda ngram: concat(lit(FRAGMENT_MARK), ngram)
    )


def _split_pattern() -> tuple[Column, Column, Column]:
    """Split a pattern into its start anchor, body and end anchor."""
    parts_regex = r"(?s)\A([|]{0,2})(.*?)([|]?)\z"
    start, body, end = (
        regexp_extract("pattern", parts_regex, group) for group in (1, 2, 3)
    )
    return start, body, end


def _extract_literal_tokens() -> Column:
    """Extract a pattern's complete tokens, falling back to its longest n-grams.

    Text next to a wildcard or unanchored end is not complete, as it may be part of a longer token.
    """
    start, body, end = _split_pattern()
    prefix, suffix = (when(anchor == "", "*").otherwise("/") for anchor in (start, end))
    full_tokens = tokens(concat(prefix, body, suffix), _DELIMITED_TOKEN_PATTERN)
    choices = [
        full_tokens,
        *(extract_fragments(body, width) for width in _FRAGMENT_WIDTHS),
    ]
    return coalesce(
        *(when(size(choice) > 0, choice) for choice in choices), full_tokens
    )


def _build_regex() -> Column:
    """Convert a pattern to a regex, with atomic groups between wildcards to avoid backtracking."""
    start, body, end = _split_pattern()
    escaped = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body_regex = replace(escaped, lit("^"), lit(rf"(?:\A|\z|[{_SEPARATORS}])"))
    return concat(
        when(col("match_case"), r"(?s)\A(?>").otherwise(r"(?si)\A(?>"),
        when(start == HOST_ANCHOR, "(?:[^/?#]*?[.])??")
        .when(start == "", ".*?")
        .otherwise(""),
        replace(body_regex, lit("*"), lit(")(?>.*?")),
        when(end == "", ")").otherwise(r"\z)"),
    )
