"""Jobs that run the LLM data operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, source, n_chars), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `conversations` (conv_id, turn, role, text), each stored as `<table>.parquet`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, floor, log2

from chainlake.llm import (
    chat,
    impact_search,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    token_counts,
)
from chainlake.llm.conversation_repair import repair_conversations
from chainlake.llm.exact_dedup import StreamingDeduplicator
from chainlake.llm.labels import is_held_out
from chainlake.llm.license_scan import scan_licenses
from chainlake.llm.quality import QualityModel, fit_quality_model
from chainlake.llm.spelling_variants import group_spellings, word_occurrences
from chainlake.llm.toxicity import fit_toxicity_model
from chainlake.llm.words import ascii_lower

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIN_WORD_LENGTH = 6


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the 512-token limit."""
    docs = read_table(spark, "documents", data_dir)
    return token_counts.with_token_counts(
        docs, _tokenizer_path(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = build_packed_pieces(
        read_table(spark, "documents", data_dir), tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality and flag those held out from training."""
    docs = read_table(spark, "documents", data_dir)
    scored = docs.select(
        "doc_id", train_quality_model(spark, docs, data_dir).score().alias("score")
    )
    return _classify_by_threshold(scored, MIN_QUALITY)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, "documents", data_dir)
    return jaccard_join.near_duplicate_groups(docs, width=4, threshold=0.85).drop(
        "text_key"
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's cleaned text and removed spans."""
    cleaned = line_dedup.remove_repeated_lines(
        read_table(spark, "documents", data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "removed_lines", "removed_spans", "text")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose ID is divisible by 20.

    Embeddings are quantized at scale 64, and self-matches are excluded.
    """
    vectors = impact_search.quantize_embeddings(
        read_table(spark, "embeddings", data_dir), scale=64
    )
    queries = vectors.filter("vec_id % 20 = 0")
    return impact_search.search(
        impact_search.build_index(vectors), queries, k=20, skip_own_id=True
    )


def dedup_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return exact deduplication decisions, ignoring ASCII case and keeping the largest ID in each group."""
    deduplicator = StreamingDeduplicator(
        spark, f"{data_dir}/documents.parquet", state_dir, normalize=ascii_lower
    )
    decisions = deduplicator.catch_up().decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans, dropping any that are a prefix of a longer one."""
    return chat.format_conversations(read_table(spark, "conversations", data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, "documents", data_dir).select("doc_id", "text", "source")
    return build_mix_allocation(docs, with_texts=False).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holdout flag and matched terms."""
    docs = read_table(spark, "documents", data_dir).select("doc_id", "text")
    scored = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    ).apply(docs)
    evidence_exprs = (
        "evidence.n_hits",
        "evidence.n_quoted",
        "array_join(evidence.terms, ' ') AS terms",
    )
    return _classify_by_threshold(
        scored.selectExpr("doc_id", "toxicity AS score", *evidence_exprs), MIN_TOXICITY
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, the positions of the names, and a confidence score.

    The `base` columns cover license name matches only. `score` is the best match's fraction of matching words,
    with a penalty for short templates: a two-word name scores 0.5 and a full notice close to 1.
    """
    scanned = scan_licenses(
        read_table(spark, "documents", data_dir).select("doc_id", "text")
    )
    return scanned.withColumn(
        "names", expr("filter(licenses, match -> match.is_name)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(transform(licenses, m -> (m.length - m.edits) / (m.length + 2))), 0D) AS score",
    )


def repair_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply minimum-cost edits so user and assistant turns alternate, and include an audit of the edits."""
    return repair_conversations(read_table(spark, "conversations", data_dir))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent long word to a much more frequent word at edit distance 1, if one exists."""
    occurrences = word_occurrences(
        read_table(spark, "documents", data_dir), MIN_WORD_LENGTH
    )
    return group_spellings(occurrences, min_length=MIN_WORD_LENGTH)


def read_table(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier.

    The only metadata feature is the log2 bucket of `n_chars`, to avoid bias for or against a whole source or language.
    """
    return fit_quality_model(
        docs,
        _read_training_labels(spark, data_dir, "quality"),
        [floor(log2("n_chars"))],
    )


def build_mix_allocation(docs: DataFrame, with_texts: bool = True) -> DataFrame:
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.allocate_mix(
        docs, weights, share=1.0, max_epochs=3, with_texts=with_texts
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = _tokenizer_path(tokenizer_dir)
    return packing.pack_documents(
        docs, path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, "labels", data_dir).filter(~is_held_out(col("doc_id")))
    return labels.select("doc_id", col(column).alias("label"))


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _classify_by_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
