"""Document quality classifier: a small MLP over pooled random-indexing word vectors.

The word vectors are learned unsupervised from the full corpus. Only the MLP is trained on a sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from coursetrail.llm.arrays import matrix_to_list_array, split_batches
from coursetrail.llm.frames import select_id_and_text
from coursetrail.llm.network import MLPClassifier, MLPTrainingConfig, fit_mlp
from coursetrail.llm.word_vectors import RandomIndexingConfig, WordVectors
from coursetrail.storage.scratch import drop_materialized, materialize_with_count


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier whose size is independent of the corpus."""

    vectors: WordVectors
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    indexing_config: RandomIndexingConfig = RandomIndexingConfig(),
    training_config: MLPTrainingConfig = MLPTrainingConfig(),
) -> QualityModel:
    """Train a quality model on ``docs`` and ``labels`` (columns ``doc_id, quality``).

    The MLP is trained on at most ``max_examples`` labelled documents, sampled by hash. Labels other
    than 0 and 1, and labels with no matching document, are ignored. Rows are deduplicated, and a
    document with both labels is an example of both classes.
    """
    vectors = WordVectors.learn(docs, indexing_config)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = matrix_to_list_array(vectors.pool(batch["text"]))
            yield batch.select(["doc_id", "quality"]).append_column(
                "features", features
            )

    texts = select_id_and_text(docs)
    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    matched_labels, n_labels = materialize_with_count(
        valid_labels.distinct().join(texts, "doc_id", "left_semi")
    )
    sample_key = expr(
        f"(xxhash64({training_config.seed}, doc_id) >>> 11) / {2**53}D * {n_labels}"
    )
    sample = (
        matched_labels.where(sample_key < max_examples)
        .orderBy(sample_key, "quality")
        .limit(max_examples)
    )
    features_df = texts.join(broadcast(sample), "doc_id").mapInArrow(
        extract_features, "doc_id bigint, quality int, features array<double>"
    )
    examples = (
        features_df.distinct()
        .orderBy(sample_key, *features_df.columns)
        .limit(max_examples)
        .toArrow()
    )
    drop_materialized(matched_labels)
    features = examples["features"].combine_chunks().flatten().to_numpy()
    feature_matrix = features.reshape(-1, len(vectors.emphasis))
    network = fit_mlp(
        feature_matrix,
        examples["quality"].to_numpy(),
        vectors.emphasis,
        training_config,
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only its text.

    Null, empty and blank texts are all scored as a text with no tokens. Very long texts are pooled
    in full, using memory proportional to their length.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = model.network.probabilities(model.vectors.pool(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores.round(6)})

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
