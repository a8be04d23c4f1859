"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All stages but the last return rows of ``docs``
unchanged, including any extra columns. Empty input gives empty output, and no stage truncates long
texts. See each operator for how it handles nulls, blank texts and duplicate rows. Stages that run
Python code lower the session's Arrow batch size to reduce memory usage.
"""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.llm.decontamination import drop_contaminated
from coursetrail.llm.frames import limit_arrow_batches
from coursetrail.llm.language import filter_by_language, train_language_model
from coursetrail.llm.mixing import MixOptions, assign_round_robin_weights, mix_sources
from coursetrail.llm.near_duplicates import drop_near_duplicates
from coursetrail.llm.packing import PackOptions, pack_documents
from coursetrail.llm.queries import SOURCE_WEIGHTS, read_table
from coursetrail.llm.tokenizer import Tokenizer
from coursetrail.storage.scratch import (
    drop_materialized,
    discarding_intermediates,
    materialize,
)

MAX_REPEATS = 3


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no dominant language or match none of the trained languages."""
    limit_arrow_batches(spark)
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap of five-word shingles)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Copies of a document keep its id."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, MixOptions(max_repeats=MAX_REPEATS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, placing copies of a document in different matrices."""
    limit_arrow_batches(spark)
    return pack_documents(docs, Tokenizer.load(), PackOptions(interleave=MAX_REPEATS))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    A stage's output stays in the shared checkpoint directory until the next stage is materialized.
    Its other intermediate data is deleted as soon as the stage finishes.
    """
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        with discarding_intermediates(spark) as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        drop_materialized(previous_docs)
    return final_stage(spark, docs, sf_dir)
