"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, updating `n_chars` where the text changed. Nulls, duplicate rows and empty tables are handled as
documented by each stage's operator. Texts are read in full regardless of length, and deduplication keeps the document
with the lowest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from chainlake.llm import jaccard_join, jobs, line_dedup, mixing
from chainlake.llm.documents import nest_documents, unnest_documents
from chainlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the `labels` table in `sf_dir`."""
    return docs.filter(
        jobs.train_quality_model(spark, docs, sf_dir).score() >= jobs.MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that become blank."""
    cleaned = line_dedup.remove_repeated_lines(
        _pack_passthrough_columns(docs, "doc_id")
    )
    return _restore_columns(
        cleaned.filter(r"removed_lines = 0 OR text RLIKE '\\S'"),
        changed="removed_lines > 0",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 5-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each epoch that includes it."""
    mixed = mixing.build_mix(
        jobs.build_mix_allocation(_pack_passthrough_columns(docs, "doc_id", "source"))
    )
    return _restore_columns(mixed, changed="taken < (epoch + 1) * size")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Returns the sequence pieces with their token ids and a CRC32 checksum of the ids."""
    return jobs.build_packed_pieces(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in the shared directory."""
    docs = jobs.read_table(spark, "documents", sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest the input in a struct, exposing only `text` and `required_cols`, so added columns cannot overwrite it."""
    nested_docs = nest_documents(
        docs, **{name: col(name) for name in ("text", *required_cols)}
    )
    return nested_docs.withColumn("doc", col("doc").withField("text", lit("")))


def _restore_columns(nested_docs: DataFrame, changed: str) -> DataFrame:
    return unnest_documents(
        nested_docs,
        text=col("text"),
        n_chars=expr(f"IF({changed}, length(text), doc.n_chars)"),
    )
