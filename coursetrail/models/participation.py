"""Impute missing ``participated`` flags, which tier 2 matches depend on."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.models.probability import with_probability
from coursetrail.usage.sessions import ROUTE_SQL

_STATUS_CLASS_EXPR = "ifnull(string(http_status DIV 100), '?')"
_FEATURES = {
    "controller": "web_application_controller",
    "action": "web_application_action",
    "route": ROUTE_SQL,
    "method": "upper(http_method)",
    "outcome": _STATUS_CLASS_EXPR,
    "route_outcome": f"{ROUTE_SQL} || {_STATUS_CLASS_EXPR}",
    "context": "web_application_context_type",
    "url_shape": "regexp_replace(url, '[0-9]+|=[^&]*', '')",
}


def estimate_participation(logs: DataFrame) -> DataFrame:
    """Estimate the participation probability for requests whose flag is missing or held out.

    Every fifth id among the labelled rows is held out for evaluation. The rest are aggregated into
    weighted rows per feature combination and label, so training does not iterate over the full log.
    """
    role_sql = """CASE WHEN participated IS NULL THEN 'apply'
                   WHEN participated IN (0, 1) THEN if(id % 5 = 0, 'test', 'train') END"""
    rows = logs.select(
        *named_exprs(log_id="id", role=role_sql),
        "participated",
        *named_exprs(**_FEATURES),
    )
    training = (
        rows.where("role = 'train'")
        .groupBy(*_FEATURES, *named_exprs(label="participated = 1"))
        .agg(*named_exprs(weight="count(DISTINCT log_id)"))
    )
    rows_to_score = rows.where("role <> 'train'").distinct()
    encoder = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 13
    )
    return with_probability(rows_to_score, training, encoder, prior_strength=10).drop(
        *_FEATURES
    )
