"""Detect sessions that are anomalous relative to the same user's other sessions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, ln, row_number, when, xxhash64

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.report_text import format_location
from coursetrail.functions.times import LOCAL_ZONE, utc_to_local
from coursetrail.operators.joins import hybrid_join, salt_hot_keys, union_all
from coursetrail.storage.layout import estimate_write_tasks
from coursetrail.storage.scratch import materialize, materialize_with_count
from coursetrail.usage.sessions import SESSION_KEYS, filter_session_rows

# Hours and pages get lower weights because they vary far more per user than country or browser.
FEATURE_WEIGHTS = {
    "country": 2.0,
    "place": 1.0,
    "browser": 1.5,
    "hours": 0.75,
    "pages": 0.5,
}


def score_session_anomalies(
    logs: DataFrame,
    ip_geo: DataFrame,
    zone: str = LOCAL_ZONE,
    weights: Mapping[str, float] = FEATURE_WEIGHTS,
) -> DataFrame:
    """Score and rank each session against a profile built from its user's session history.

    A feature value's surprisal is the negative log of the fraction of the user's sessions that
    contain it. It is 0 for a constant feature or a user with a single session, and grows as the
    value gets rarer. Each feature's surprisal is averaged over the session's requests; ``score``
    is the weighted sum of those averages and ``main_reason`` is the top contributing feature.
    """
    feature_counts, row_count = materialize_with_count(
        _count_session_features(logs, ip_geo, zone)
    )
    surprisal_exprs = {
        f"{name}_surprise": f"""ifnull(sum(surprise * requests) FILTER (WHERE habit = '{name}')
                                       / sum(requests) FILTER (WHERE habit = '{name}'), 0)"""
        for name in weights
    }
    score_terms = {
        name: f"{weight}D * {name}_surprise" for name, weight in weights.items()
    }
    reasons_sql = ", ".join(
        f"struct({term} AS part, '{name}' AS name)"
        for name, term in score_terms.items()
    )
    scored = (
        _with_surprisal(
            feature_counts, estimate_write_tasks(logs.sparkSession, row_count)
        )
        .groupBy(*SESSION_KEYS, "_salt")
        .agg(
            *named_exprs(
                started_at="min(first_time)",
                log_rows="sum(if(habit = 'hours', requests, 0))",
                **surprisal_exprs,
            )
        )
        .drop("_salt")
        .selectExpr(
            "*", f"rint(1000 * ({' + '.join(score_terms.values())})) / 1000 AS score"
        )
        .selectExpr(
            "*",
            f"if(score > 0, array_max(array({reasons_sql})).name, NULL) AS main_reason",
        )
    )
    return _with_rank(materialize(scored))


def _count_session_features(logs: DataFrame, ip_geo: DataFrame, zone: str) -> DataFrame:
    """Count requests per session, feature and hashed value, excluding missing values.

    Strings are hashed before any shuffle. Sessions are pre-aggregated by day to avoid skew from
    long-running bot sessions. ``is_first`` marks one row per session and feature.
    """
    hour = F.hour(utc_to_local("timestamp", zone))
    geo_features = {
        "country": col("country"),
        "place": when(col("city") != "", format_location("city", "region", "country")),
    }
    request_features = {
        "browser": col("user_agent"),
        "hours": floor(hour / 3).cast("string"),
        "pages": col("web_application_controller"),
    }
    feature_names = [*geo_features, *request_features]
    session_day_keys = [*SESSION_KEYS, "day"]
    geo_lookup = ip_geo.select(
        col("ip").alias("remote_ip"), *_hash_text_columns(geo_features)
    )
    rows = filter_session_rows(logs).select(
        *SESSION_KEYS,
        "id",
        "timestamp",
        "remote_ip",
        *_hash_text_columns(request_features),
    )
    num_partitions = estimate_write_tasks(logs.sparkSession, logs.count())
    agg_exprs = named_exprs(requests="sum(requests)", first_time="min(first_time)")
    feature_window = Window.partitionBy(*SESSION_KEYS, "habit").orderBy("value")
    return (
        hybrid_join(rows, geo_lookup, "remote_ip")
        .withColumn("day", col("timestamp").cast("date"))
        .repartition(num_partitions, *session_day_keys)
        .groupBy(*session_day_keys, *feature_names)
        .agg(*named_exprs(requests="count(DISTINCT id)", first_time="min(timestamp)"))
        .selectExpr("*", _unpivot_features_sql(feature_names))
        .where("value IS NOT NULL")
        .groupBy(*session_day_keys, "habit", "value")
        .agg(*agg_exprs)
        .repartition(num_partitions, *SESSION_KEYS)
        .groupBy(*SESSION_KEYS, "habit", "value")
        .agg(*agg_exprs)
        .withColumn("is_first", row_number().over(feature_window) == 1)
    )


def _hash_text_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [
        when(column != "", xxhash64(column)).alias(name)
        for name, column in columns.items()
    ]


def _unpivot_features_sql(feature_names: list[str]) -> str:
    """Build a ``stack`` expression, which, unlike ``unpivot``, preserves output partitioning."""
    pairs_sql = ", ".join(f"'{name}', {name}" for name in feature_names)
    return f"stack({len(feature_names)}, {pairs_sql}) AS (habit, value)"


def _with_surprisal(feature_counts: DataFrame, num_partitions: int) -> DataFrame:
    """Add each value's ``surprise``, keeping a session's rows co-located under one ``_salt``.

    Joining on the value would split them across partitions. Instead, each user's profile is
    replicated to their sessions, which are salted across several partitions for high-volume users.
    """
    value_keys = ["user_id", "habit", "value"]
    counts = feature_counts.groupBy(*value_keys).agg(
        *named_exprs(showing="count(*)", firsts="count_if(is_first)")
    )
    session_count = F.sum("firsts").over(Window.partitionBy("user_id", "habit"))
    profiles = counts.select(
        *value_keys, ln(session_count / col("showing")).alias("surprise")
    )
    return (
        union_all(
            salt_hot_keys(
                feature_counts, profiles, "user_id", "session_id", num_partitions
            )
        )
        .repartition(num_partitions, "user_id", "_salt")
        .withColumn(
            "surprise", F.max("surprise").over(Window.partitionBy(*value_keys, "_salt"))
        )
        .where("session_id IS NOT NULL")
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Rank sessions by descending score, with ties sharing a rank.

    Scores are logarithmic and rounded to three decimals, so the unpartitioned window over distinct
    scores stays small regardless of the number of sessions.
    """
    higher_score_count = F.sum("count").over(Window.orderBy(desc("score"))) - col(
        "count"
    )
    ranks = (
        scored.groupBy("score")
        .count()
        .select("score", (higher_score_count + 1).alias("anomaly_rank"))
    )
    return scored.join(ranks, "score").select(*scored.columns, "anomaly_rank")
