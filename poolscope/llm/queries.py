"""Queries that run each text operator on a full table in a data directory and return easily comparable results.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and ``conversations``
(conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from poolscope.llm.bpe import Vocabulary, with_decoded_bytes, with_token_ids
from poolscope.llm.chat import rotate_perspectives
from poolscope.llm.decontamination import with_contamination
from poolscope.llm.jaccard import SimilarityConfig, group_near_duplicates
from poolscope.llm.kneser_ney import train_language_model, with_perplexity
from poolscope.llm.language import fit_language_classifier, with_language
from poolscope.llm.license_notices import FAMILY_NOTICES
from poolscope.llm.licenses import index_licenses, with_licenses
from poolscope.llm.quality import assess_quality
from poolscope.llm.secret_scan import PATTERNS, learn_corpus_formats, with_secrets
from poolscope.llm.sharding import assign_shards
from poolscope.session import stage

SHARDS = 8
FOLDS = 5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` if they have quality >= 0.5, at least 10 words and at most 20% repeated words."""
    fail_condition = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    return assess_quality(read_text_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{fail_condition} AS base_failed",
        f"NOT ({fail_condition}) AND quality >= 0.5 AS kept",
        "quality",
        "array_join(objections, ',') AS objections",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with balanced row counts, stratified by source.

    ``size`` is the text length in bytes plus one for a separator. ``grown_shard`` is always null because adding a
    shard would redistribute rows across all shards.
    """
    text_bytes = "binary(coalesce(text, ''))"
    doc_metadata = read_text_table(spark, data_dir).selectExpr(
        "doc_id",
        "source",
        f"octet_length({text_bytes}) + 1L AS size",
        f"crc32({text_bytes}) AS text_crc32",
    )
    return assign_shards(stage(doc_metadata, "sizes"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 90% on three-word shingles."""
    return group_near_duplicates(
        read_text_table(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which benchmark items they match."""
    docs = read_text_table(spark, data_dir).select("doc_id", "text")
    return with_contamination(
        docs, read_text_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts and a digest of the regex matches.

    A span covers the full match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret, i: struct(
                secret["opening"], i, secret["kind"], secret["end"]
            ),
        )
        sorted_spans = sort_array(
            spans.cast(
                "array<struct<start: bigint, place: int, kind: string, end: bigint>>"
            )
        )
        return transform(
            sorted_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    docs = read_text_table(spark, data_dir).select("doc_id", "text")
    return with_secrets(docs, learn_corpus_formats(docs)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        _digest(format_spans(filter_by_kind(*PATTERNS))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on all but the ``held_out`` fold."""
    docs = read_text_table(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(0).alias("held_out")
    )
    predictions = with_language(
        docs, fit_language_classifier(docs.where("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a trigram model trained on all but the ``held_out`` fold."""
    docs = read_text_table(spark, data_dir).select(
        "doc_id", "text", _in_fold(1).alias("held_out")
    )
    model = train_language_model(docs.where("NOT held_out"))
    return with_perplexity(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, along with the spans to train on."""
    return rotate_perspectives(read_text_table(spark, data_dir, "conversations"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and the decoded bytes."""
    vocabulary = load_default_vocabulary()
    encoded = with_token_ids(
        read_text_table(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return with_decoded_bytes(encoded, vocabulary).select(
        "doc_id",
        _array_size(col("token_ids")).alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document. The ``base`` columns cover license family notices."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    docs = read_text_table(spark, data_dir).select("doc_id", "text")
    families = F.filter(
        "licenses",
        lambda match: match["label"].isin([notice.label for notice in FAMILY_NOTICES]),
    )
    return with_licenses(docs, index_licenses(docs)).select(
        "doc_id",
        "n_words",
        _array_size(families).alias("n_base"),
        array_min(families["word"]).alias("first_word"),
        array_max(families["word"]).alias("last_word"),
        format_labels(families).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def _in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold``. Null IDs match every fold, so they are never used for training."""
    return expr(f"coalesce(crc32(binary(string(doc_id))) % {FOLDS} = {fold}, true)")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
