"""Pipeline from raw documents to packed training sequences: filter, classify, deduplicate and pack.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. The first
three only filter rows. The first stage drops null, empty and very short texts, and the third drops
duplicates. All four accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm import jobs
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.quality_rules import filter_by_quality
from creditloom.llm.tasks import configure_arrow_batch_size
from creditloom.storage.scratch import IterationState, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality rules, weighting each rule by its accuracy on ``docs``."""
    configure_arrow_batch_size(spark)
    return filter_by_quality(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that the classifier predicts to be high quality.

    The classifier is trained on the corpus's labelled documents, because few low-quality examples
    remain in ``docs``.
    """
    return jobs.fit_quality_model(spark, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences and return the resulting segments."""
    configure_arrow_batch_size(spark)
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table.

    Each stage's output is checkpointed to the shared directory as Parquet, so losing an executor
    does not recompute earlier stages. A stage's input and intermediate data are released once its
    output has been written.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        with scratch_scope():
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
