"""Checks for ambiguous or duplicate logins that would misidentify users or cause join fan-out."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs


def login_conflicts(pseudonyms: DataFrame, requests: DataFrame) -> DataFrame:
    """Find duplicate logins after trimming and lowercasing, and count their audit requests."""
    conflicts_df = (
        pseudonyms.where("user_id IS NOT NULL AND unique_id IS NOT NULL")
        .groupBy("unique_id", "user_id")
        .count()
        .groupBy(*named_exprs(folded_login="lower(trim(unique_id))"))
        .agg(
            *named_exprs(
                login_rows="sum(count)",
                spellings="count(DISTINCT unique_id)",
                users="count(DISTINCT user_id)",
                most_copies="max(count)",
            )
        )
        .where("login_rows > 1")
    )
    request_counts_df = requests.groupBy(
        *named_exprs(folded_login="lower(trim(username))")
    ).agg(*named_exprs(requests="count(*)"))
    return conflicts_df.join(request_counts_df, "folded_login", "left").fillna(
        {"requests": 0}
    )
