"""Queries that apply the corpus operators to full tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substr, when

from coursetrail.llm import chat
from coursetrail.llm.conversation_repair import repair_conversations, summarize_repairs
from coursetrail.llm.decontamination import measure_contamination
from coursetrail.llm.exact_duplicates import mark_exact_duplicates
from coursetrail.llm.identifiers import IDENTIFIER_KINDS
from coursetrail.llm.language import identify_languages, train_language_model
from coursetrail.llm.minhash import MinHashConfig
from coursetrail.llm.mixing import assign_round_robin_weights, plan_mix
from coursetrail.llm.near_duplicates import find_near_duplicates
from coursetrail.llm.packing import pack_documents
from coursetrail.llm.periodic_runs import collapse_runs
from coursetrail.llm.quality import score_quality, train_quality_model
from coursetrail.llm.repeated_passages import remove_repeated_passages
from coursetrail.llm.sanitization import sanitize
from coursetrail.llm.tokenizer import Tokenizer
from coursetrail.llm.url_filters import classify_urls
from coursetrail.llm.url_rules import (
    ALLOW,
    BLOCK,
    HOST_ANCHOR,
    Rule,
    create_rule_table,
    make_site_rule,
)
from coursetrail.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3

# (action, host, path) rules. Each rule also applies to the host's subdomains.
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Adult, gambling and spam keywords that block a URL when no site rule matches.
BLOCKED_WORDS = (
    "adult bets betting casino escort jackpot payday pills poker porn spam viagra warez xxx"
).split()


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, table_name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document sample counts for a corpus-sized mix with source weights 5, 2 and 1."""
    docs = read_table(spark, folder)
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% word bigram similarity."""
    return find_near_duplicates(
        read_table(spark, folder), MinHashConfig(shingle_words=2)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, folder)
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "runs"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a word 10-gram from the benchmark."""
    contamination = measure_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: direct identifiers and the terms that could disclose them."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    direct_spans = F.filter("spans", lambda span: span["kind"].isin(*IDENTIFIER_KINDS))
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in IDENTIFIER_KINDS
    )
    digest_expr = f"sha2({format_spans_sql('direct')}, 256) AS base_sha256"
    sanitized = sanitize(read_table(spark, folder)).withColumn("direct", direct_spans)
    return sanitized.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans_sql('spans')} AS spans"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_table(spark, folder)
    is_held_out = _in_fold(0, 5)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder), Tokenizer.load())


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return mark_exact_duplicates(read_table(spark, folder))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Compute digests after a format/parse round trip to verify turns and trainable text."""
    parsed_turns = chat.parse_turns(col("formatted"))
    turn_lines = "transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    return (
        chat.format_conversations(turns)
        .withColumns(
            {
                "turns": parsed_turns,
                "trained": chat.extract_trainable_text(col("segments")),
            }
        )
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2(array_join({turn_lines}, ''), 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
            "first_error",
            "complete",
        )
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's highest-exponent run, with digests of its runs and collapsed text.

    Exponents (length / period) are compared exactly, and ties go to the first run. The four columns
    describing that run are null if the document has no runs.
    """
    is_better = "best IS NULL OR run.length * best.period > best.length * run.period"
    best_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({is_better}, run, best)) AS best"
    run_lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    normalized_text = r"trim(regexp_replace(collapsed, r'\s{2,}|[\x09-\x0D]', ' '))"
    return (
        collapse_runs(docs)
        .selectExpr("*", best_run)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            f"sha2({normalized_text}, 256) AS collapsed_sha256",
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, or else by URL keywords."""
    site_rules = (make_site_rule(*rule_args, priority=1) for rule_args in SITE_RULES)
    rules = create_rule_table(
        spark, [*site_rules, *(Rule(f"^{word}^") for word in BLOCKED_WORDS)]
    )
    matched_site_rule = when(
        col("priority") == 1, substr("pattern", lit(len(HOST_ANCHOR) + 1))
    )
    classified = classify_urls(read_table(spark, folder, "pages"), rules)
    return classified.select(
        "page_id", "host", "path", matched_site_rule.alias("rule"), "verdict", "pattern"
    )


def repair_reports(turns: DataFrame) -> DataFrame:
    """Report each conversation's errors and the cost, audit and digest of its minimum-cost repair."""
    return summarize_repairs(repair_conversations(turns))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null ID belongs to no fold."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")
