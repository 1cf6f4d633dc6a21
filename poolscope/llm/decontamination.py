"""Detect benchmark contamination in a corpus, using one Aho-Corasick automaton and a single scan of each text.

The corpus and benchmark are normalised the same way: A to Z are lowercased, and non-alphanumeric ASCII characters
delimit words. A *window* is 13 consecutive words of a benchmark item, or the entire item if it is shorter.

Indexing every window would store each word 13 times. Instead, items are split into non-overlapping seven-word
seeds. Every window fully contains a seed, so each seed match is then extended word by word in both directions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import takewhile

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from poolscope.llm.arrays import DROP_PUNCTUATION, release_memory
from poolscope.llm.columns import join_by_text, text_digest, text_of, with_fields
from poolscope.session import stage

# An automaton built from this much benchmark text uses about 200 MB per task.
MAX_AUTOMATON_BYTES = 2_500_000

# Matches a word in the original text, before normalisation.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_HIT_COLUMNS = ("item_ids", "passages")
_PASSAGE_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each text's overlap with the benchmark's ``text_columns``, such as questions and answers.

    ``n_hit`` of a text's ``n_words`` words match a window from the items in ``item_ids``, a sorted array of strings.
    A text is ``contaminated`` if ``n_hit`` is positive and at least ``min_percent`` of its words. ``passages`` holds
    the matched spans as end-exclusive word offsets and code point offsets into the original text.

    Benchmark items are deduplicated. Items without words never match, and items with a null id match but are not
    listed. A benchmark larger than ``max_automaton_bytes`` is split into partitions of that size, with one scan each;
    only the hits are materialised between scans, never the texts.
    Null texts have no words and are never flagged, and an empty benchmark flags nothing. Long texts are not truncated.
    All rows are preserved, including duplicates. Output columns overwrite input columns of the same name.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(text_of, text_columns))).alias("text"),
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_partitions = -(-total_bytes // max_automaton_bytes)

    def scan_partition(
        df: DataFrame, partition: int, prior_hits: Sequence[Column]
    ) -> DataFrame:
        items = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition
        ).collect()
        return with_fields(df, _scan(list(map(tuple, items)), window, *prior_hits))

    prior_hits = [
        array().cast(from_arrow_type(_CONTAMINATION_TYPE.field(name).type))
        for name in _HIT_COLUMNS
    ]
    if n_partitions > 1:
        docs = join_by_text(
            docs,
            _hits_by_text(
                scan_partition(docs.select("text"), i, prior_hits)
                for i in range(1, n_partitions)
            ),
        )
        prior_hits = [
            coalesce(name, empty_array)
            for name, empty_array in zip(_HIT_COLUMNS, prior_hits)
        ]
    scanned_df = scan_partition(docs, 0, prior_hits)
    return scanned_df.withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


class BenchmarkMatcher:
    """An Aho-Corasick matcher over benchmark items, given as ``(item_id, text)`` pairs."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        self._window = window
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            words = _split_words(text)
            seed_len = (window + 1) // 2 if len(words) >= window else max(len(words), 1)
            for offset in range(0, len(words) - seed_len + 1, seed_len):
                seed = _to_automaton_input(words[offset : offset + seed_len])
                postings = self._automaton.get(seed, [])
                postings.append((item_id, words, offset, seed_len))
                self._automaton.add_word(seed, postings)
        self._automaton.make_automaton()

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[str | None, int, int]]:
        """Yield ``(item_id, start, end)`` word spans whose union covers exactly the windows found in ``words``."""
        if not len(self._automaton):
            return
        text = _to_automaton_input(words)
        end = 0
        prev_pos = 0
        for trailing_space_pos, postings in self._automaton.iter(text):
            end = end + text.count(" ", prev_pos, trailing_space_pos)
            prev_pos = trailing_space_pos
            for item_id, item_words, offset, seed_len in postings:
                start = end - seed_len
                n_needed = min(self._window, len(item_words)) - seed_len
                n_before = _common_prefix_length(
                    _preceding_words(words, start, n_needed),
                    _preceding_words(item_words, offset, n_needed),
                )
                n_after = _common_prefix_length(
                    words[end : end + n_needed],
                    item_words[offset + seed_len : offset + seed_len + n_needed],
                )
                if n_before + n_after >= n_needed:
                    yield item_id, start - n_before, end + n_after


def _hits_by_text(scanned_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge scan hits by text ``digest``, omitting texts with none. Each scan contributes at most one row per text."""
    columns = text_digest().alias("digest"), *_HIT_COLUMNS
    hit_dfs = (
        stage(df.where("n_hit > 0").select(*columns).distinct(), "hits")
        for df in scanned_dfs
    )
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    return stage(
        reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs), "hits"
    )


def _scan(
    items: list[tuple], window: int, item_ids: Column, passages: Column
) -> Column:
    """Return a column of matches against ``items``, merged with the ids and passages from earlier benchmark partitions."""

    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(items, window)
        for batch in batches:
            yield pa.array(
                [
                    _summarize_contamination(matcher, *(value.as_py() for value in row))
                    for row in zip(*batch)
                ],
                _CONTAMINATION_TYPE,
            )
        release_memory()

    return arrow_udf(scan_batches, from_arrow_type(_CONTAMINATION_TYPE))(
        text_of("text"), item_ids, passages
    )


def _summarize_contamination(
    matcher: BenchmarkMatcher, text: str, item_ids: list[str], passages: list[dict]
) -> tuple:
    words = _split_words(text)
    matched_ids = set(item_ids)
    spans = {(passage["first_word"], passage["end_word"]) for passage in passages}
    for item_id, start, end in matcher.occurrences(words):
        matched_ids.add(item_id)
        spans.add((start, end))
    merged_spans: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    char_spans = [word.span() for word in _WORD.finditer(text)] if merged_spans else []
    merged_passages = [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in merged_spans
    ]
    return (
        len(words),
        sum(end - start for start, end in merged_spans),
        sorted(matched_ids - {None}),
        merged_passages,
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(DROP_PUNCTUATION).split()


def _to_automaton_input(words: list[bytes]) -> str:
    """Encode words for the automaton: one character per byte, with a space on both sides of each word."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _preceding_words(words: list[bytes], index: int, count: int) -> list[bytes]:
    """Return up to ``count`` words before ``index``, in reverse order."""
    return words[max(index - count, 0) : index][::-1]


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
