"""Group near-duplicate texts using an exact Jaccard similarity self-join on word shingles.

Signature trees determine which texts are linked. The preceding steps route candidate pairs to the same tree
without introducing false negatives:

1. Identical shingle sets are deduplicated, so duplicate texts add no further cost.
2. A set is pruned if so many of its shingles are exclusive to it that no pair could reach the threshold.
3. The remaining sets are partitioned into bounded-size tiles by their rarest shingles; see ``tiles``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from poolscope.llm.columns import temp_column_name
from poolscope.llm.parcels import prompt_shuffle_cleanup
from poolscope.llm.shingles import (
    FINGERPRINT_COLUMNS,
    with_fingerprints,
    with_exclusive_shingle_counts,
    with_shingles,
)
from poolscope.llm.tiles import BlockSize, find_links
from poolscope.operators.components import contract_to_stars
from poolscope.operators.joins import broadcast_if_small, lookup_join
from poolscope.session import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: texts are linked if their ``words``-word shingle sets have at least ``percent``% Jaccard similarity."""

    words: int = 5
    percent: int = 80
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the threshold is a percentage above 0."
            )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of linked rows) for each row.

    ``component_id`` is the lowest id in the connected component. Words are split on ASCII whitespace, with A to Z
    lowercased; a text shorter than the shingle size yields one shingle. Texts that are null or have no words never
    match, and long texts are not truncated. Duplicate rows match like any other identical texts. Rows with a null id
    also match, but ``component_id`` is null only if the component has no other id. Other columns are ignored, and
    empty input produces empty output.
    """
    return _assign_components(docs, config).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by keeping the row with the lowest id in each ``group_near_duplicates`` component.

    Rows without words are all kept. Ties on both id and text are broken arbitrarily. All columns are preserved.
    """
    linked_df = _assign_components(docs, config).where("n_links > 0")
    counts_df = linked_df.groupBy(
        "identity", expr("identity = first AS is_first")
    ).count()
    duplicates_df = stage(counts_df.where("NOT is_first OR count > 1"), "marked")
    join_key = temp_column_name()
    lookup_df = broadcast_if_small(
        duplicates_df.select(col("identity").alias(join_key), "is_first"),
        duplicates_df.count(),
    )
    keyed_df = docs.withColumn(join_key, _row_identity())
    deduped_canonical_df = keyed_df.join(
        lookup_df.where("is_first"), join_key, "left_semi"
    ).dropDuplicates([join_key])
    return (
        keyed_df.join(lookup_df, join_key, "left_anti")
        .union(deduped_canonical_df)
        .drop(join_key)
    )


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids. It sorts by id, with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key (``identity``) and the key of its component's canonical row (``first``)."""
    texts_df = docs.select(_row_identity().alias("identity"), "text")
    members_df = stage(
        with_fingerprints(texts_df, config.words).drop("text"), "members"
    )
    sets_df = stage(
        members_df.where("n_shingles > 0")
        .groupBy(*FINGERPRINT_COLUMNS, "n_shingles")
        .agg(count("*").alias("copies"), F.min("identity").alias("identity"))
        .withColumn("set_id", monotonically_increasing_id()),
        "sets",
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        links_df = stage(
            find_links(
                _filter_candidate_sets(sets_df, texts_df, config),
                config.percent,
                config.block,
            ),
            "links",
        )

    roots_df = contract_to_stars(
        links_df.where("set_id != root").selectExpr("set_id AS high", "root AS low")
    )
    linked_sets_df = stage(
        sets_df.join(roots_df.selectExpr("high AS set_id", "low"), "set_id", "left")
        .join(
            links_df.groupBy("set_id").agg(F.sum("partners").alias("partners")),
            "set_id",
            "left",
        )
        .selectExpr(
            "*",
            "coalesce(low, set_id) AS root",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        .where("n_links > 0"),
        "groups",
    )
    components_df = lookup_join(
        linked_sets_df,
        linked_sets_df.groupBy("root").agg(F.min("identity").alias("first")),
        ["root"],
    )
    return members_df.join(
        components_df.select(*FINGERPRINT_COLUMNS, "first", "n_links"),
        FINGERPRINT_COLUMNS,
        "left",
    ).selectExpr(
        "identity",
        "identity.doc_id",
        "n_shingles",
        "coalesce(first, identity) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def _filter_candidate_sets(
    sets_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sets that have enough non-exclusive shingles to reach the threshold, with their ``shingles``."""
    candidate_filter = (
        f"100 * (n_shingles - n_private) >= {config.percent} * n_shingles"
    )
    filtered_df = with_exclusive_shingle_counts(sets_df, texts_df, config.words).where(
        candidate_filter
    )
    candidates_df = stage(
        filtered_df.select("identity", "set_id", "n_shingles", "copies"), "candidates"
    )
    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df, candidates_df.count()), "identity"
    ).drop("identity")
    return stage(
        with_shingles(candidate_texts_df.dropDuplicates(["set_id"]), config.words).drop(
            "text"
        ),
        "shingles",
    )
