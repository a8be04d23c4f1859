"""Estimating the probability of a yes-or-no label."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coursetrail.storage.scratch import materialize_with_metrics, new_scratch_path


def with_probability(
    rows: DataFrame, training: DataFrame, encoder: Transformer, prior_strength: float
) -> DataFrame:
    """Fit a logistic regression to ``training`` and add its ``probability`` to ``rows``.

    Training rows have a boolean ``label`` and a ``weight``, and ``encoder`` makes ``features`` for
    both. The penalty weighs as much as ``prior_strength`` rows, so it fades as the data grows.
    Without examples of both labels there is nothing to fit, and every row gets the smoothed share.
    """
    examples, seen = materialize_with_metrics(
        training.withColumn("label", col("label").cast("double")),
        positive="ifnull(sum(label * weight), 0)",
        total="ifnull(sum(weight), 0)",
    )
    if seen["positive"] in (0, seen["total"]):
        return rows.withColumn(
            "probability", lit((seen["positive"] + 1) / (seen["total"] + 2))
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=prior_strength / seen["total"],
        maxIter=40,
        tol=1e-4,
    )
    # A freshly fitted model holds on to its session through its training summary, and cannot be
    # sent to executors once that session has observed metrics. A stored one has no summary.
    path = new_scratch_path(rows.sparkSession, "model")
    regression.fit(encoder.transform(examples)).save(path)
    scored = LogisticRegressionModel.load(path).transform(encoder.transform(rows))
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )
