"""Predict which user owns an anonymous session."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.ranking import first_per_key
from coursetrail.storage.scratch import materialize

# Combinations of session features used as predictors.
_FEATURE_COMBINATIONS = (
    ("ip",),
    ("ip", "agent"),
    ("ip", "course"),
    ("agent", "course"),
    ("ip", "agent", "course"),
    ("agent", "course", "daytime"),
)


def predict_session_owners(logs: DataFrame) -> DataFrame:
    """Predict the owner of each anonymous session and of a 20% holdout of labelled sessions.

    The model is one decision table per feature combination. Each rule maps a value to its most
    frequent owner in the training sessions, with a confidence weight. The prediction is a weighted
    vote over a session's matching rules. A shared gateway IP therefore yields one low-weight rule
    rather than thousands of candidates, and the cost is linear in the number of log rows.
    """
    rows = logs.where("session_id <> '' AND remote_ip <> ''")
    features = materialize(
        lookup_join(_extract_session_features(rows), _roles(rows), ["session_id"])
    )
    rules = (
        _hash_feature_combinations(features.where("role = 'train'"))
        .groupBy("clue", "owner_id")
        .count()
        .groupBy("clue")
        .agg(
            *named_exprs(
                guessed_user_id="min(struct(-count, owner_id)).owner_id",
                vote="bigint(1e6 * pow(max(count) / (sum(count) + 1), 2))",
            )
        )
    )
    candidate_votes = (
        lookup_join(
            _hash_feature_combinations(features.where("role <> 'train'")),
            rules,
            ["clue"],
            "left",
        )
        .groupBy("session_id", "role", "owner_id", "guessed_user_id")
        .agg(*named_exprs(votes="sum(vote)"))
    )
    predictions = first_per_key(
        candidate_votes, ["session_id"], [desc("votes"), "guessed_user_id"]
    )
    return predictions.drop("votes")


def _roles(rows: DataFrame) -> DataFrame:
    """Split sessions into train, test and apply. Multi-user sessions are dropped as label noise."""
    role_sql = """CASE WHEN min(user_id) IS NULL THEN 'apply'
                   WHEN min(user_id) = max(user_id) THEN if(min(id) % 5 = 0, 'test', 'train') END"""
    sessions = rows.groupBy("session_id").agg(
        *named_exprs(role=role_sql, owner_id="min(user_id)")
    )
    return sessions.where("role IS NOT NULL")


def _extract_session_features(rows: DataFrame) -> DataFrame:
    features = rows.selectExpr(
        "session_id",
        "remote_ip AS ip",
        "if(user_agent <> '', xxhash64(user_agent), NULL) AS agent",
        "course_id AS course",
        "hour(timestamp) DIV 4 AS daytime",
    )
    return features.distinct()


def _hash_feature_combinations(features: DataFrame) -> DataFrame:
    """Hash each session's distinct feature combinations, skipping any with a null feature."""
    hash_exprs = []
    for index, combination in enumerate(_FEATURE_COMBINATIONS):
        has_null_sql = " OR ".join(f"{feature} IS NULL" for feature in combination)
        hash_exprs.append(
            f"if({has_null_sql}, NULL, xxhash64({index}, {', '.join(combination)}))"
        )
    explode_sql = f"explode(array({', '.join(hash_exprs)})) AS clue"
    feature_hashes = features.selectExpr("session_id", "role", "owner_id", explode_sql)
    return feature_hashes.where("clue IS NOT NULL").distinct()
