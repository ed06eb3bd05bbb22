"""Holdout splitting and training data sampling for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from chainlake.llm.documents import nest_documents, unnest_documents
from chainlake.sources.scratch import materialize, materialize_lookup


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which must not be trained on. False for a null ID."""
    return coalesce(crc32(doc_id.cast("string")) % num_folds == 0, lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` documents with their `label`, deterministically by ID hash.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, and documents with conflicting
    labels are excluded. Documents are deduplicated by ID.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = materialize_lookup(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = (
        nest_documents(docs, doc_id=col("doc_id"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    return materialize(
        unnest_documents(
            examples.agg(F.max("doc").alias("doc")), label=col("label").cast("int")
        )
    )
