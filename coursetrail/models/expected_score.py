"""Detect scores far above the value predicted from pre-submission activity."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from coursetrail.storage.scratch import materialize_with_metrics

_FEATURES = {"activity": "log1p(log_rows)", "reading": "log1p(reading_rows)"}
_MIN_VARIANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-12
_MIN_RESIDUAL = 0.001


def estimate_expected_scores(
    activity: DataFrame, eligible: DataFrame, rmse_multiplier: float = 2.0
) -> DataFrame:
    """Regress graded scores on log-transformed prior activity and reading using least squares.

    ``activity`` is the output of ``work_before_submission``. A score is flagged as unusually high
    if its residual exceeds ``rmse_multiplier`` times the root mean squared error (RMSE).
    """
    graded = eligible.where(
        "workflow_state = 'graded' AND abs(score) < double('Infinity')"
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    variables = (*_FEATURES, "score")
    rows, moments = materialize_with_metrics(
        activity.join(graded, "submission_id").selectExpr(
            "submission_id", "score", *feature_exprs
        ),
        **{name: f"ifnull(avg({name}), 0)" for name in variables},
        **{
            f"{a}_{b}": f"ifnull(covar_pop({a}, {b}), 0)"
            for a in _FEATURES
            for b in variables
        },
    )
    expected_score = lit(moments["score"])
    for name, coefficient in zip(_FEATURES, _solve_coefficients(moments), strict=True):
        expected_score = expected_score + (col(name) - moments[name]) * coefficient
    predictions = rows.select(
        "submission_id", "score", expected_score.alias("expected_score")
    )
    rmse = predictions.selectExpr(
        "ifnull(sqrt(avg(pow(score - expected_score, 2))), 0)"
    ).first()[0]
    threshold = max(rmse_multiplier * rmse, _MIN_RESIDUAL)
    return predictions.withColumn(
        "unusually_high", expr("score - expected_score") > threshold
    )


def _solve_coefficients(moments: dict[str, float]) -> list[float]:
    """Solve the normal equations. The pseudo-inverse handles constant and collinear features."""
    covariance = np.array([[moments[f"{a}_{b}"] for b in _FEATURES] for a in _FEATURES])
    covariance[np.abs(covariance) < _MIN_VARIANCE] = 0
    score_covariance = np.array([moments[f"{name}_score"] for name in _FEATURES])
    return (
        np.linalg.pinv(covariance, rcond=_COLLINEARITY_TOLERANCE) @ score_covariance
    ).tolist()
