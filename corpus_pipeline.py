"""Standard preprocessing pipeline for a training corpus, from raw documents to token ids.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, struct, when

from poolscope.llm.bpe import with_token_ids
from poolscope.llm.decontamination import with_contamination
from poolscope.llm.jaccard import drop_near_duplicates
from poolscope.llm.language import LETTER, fit_language_classifier, with_language
from poolscope.llm.queries import load_default_vocabulary, read_text_table
from poolscope.llm.secret_scan import learn_corpus_formats, with_redacted_text
from poolscope.session import stage

# Low enough that even an equal mix of three languages passes.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are not in one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. A document's own label, null or not, is ignored when scoring
    it. If the corpus has no labels, every text containing a letter is kept.
    """
    classifier = fit_language_classifier(docs)
    if not classifier.languages:
        return docs.where(col("text").rlike(LETTER))
    return (
        with_language(_nest_rows(docs), classifier)
        .where(col("lang_score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id from each near-duplicate cluster.

    Documents are linked when they share 80% of their five-word shingles. Texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark. Null texts are kept."""
    scanned_df = with_contamination(
        _nest_rows(docs), read_text_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.where("NOT contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows with no secrets are unchanged."""
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    scanned_df = with_redacted_text(_nest_rows(docs), learn_corpus_formats(docs))
    return scanned_df.select(
        when(isnull("redacted"), col("row")).otherwise(redacted_row).alias("row")
    ).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null or empty texts produce no tokens."""
    encoded_df = with_token_ids(
        docs.select("doc_id", "text"), load_default_vocabulary()
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output to shared storage as Parquet."""
    docs = read_text_table(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus a ``row`` struct of all input columns, so that operators cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")
