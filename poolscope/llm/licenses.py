"""Licence notice detection using a positional inverted index of each notice's rarest words.

Words are normalised as for decontamination. A first pass computes the document frequency of every notice word.
The words with the highest inverse document frequency (IDF) in each mandatory phrase become its *anchors*, and the
index maps each anchor to a postings list of (notice, position) pairs. Only anchors are looked up when scanning.
An anchor at position p in the text and q in a notice implies that the notice starts at p - q. Where all of a
notice's anchors align, its mandatory phrases are verified and the match is scored by word overlap.

Every match contains its notice's anchors, so document frequencies affect only performance, never the results.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from poolscope.llm.arrays import (
    DROP_PUNCTUATION,
    EncodedWords,
    run_starts,
    iter_text_chunks,
)
from poolscope.llm.columns import map_texts, text_of
from poolscope.llm.license_notices import NOTICES, Notice

MIN_SCORE = 0.7
# Maximum shift, in words, allowed between parts of a notice to tolerate insertions and deletions.
SLACK = 4

_ANCHORS_PER_PHRASE = 2
_LICENSES = pa.list_(
    pa.struct({"label": pa.string(), "word": pa.int64(), "score": pa.float64()})
)


@dataclass(frozen=True)
class _Phrase:
    """Word positions of a mandatory phrase within its notice, and its anchor positions, rarest first."""

    places: range
    anchors: list[int]


@dataclass(frozen=True)
class _Template:
    """A notice encoded as word ids. The phrase with the rarest anchor comes first."""

    label: str
    words: list[int]
    phrases: list[_Phrase]


class LicenseIndex:
    """Inverted index of notice anchors. ``idf`` maps each notice word to its inverse document frequency."""

    def __init__(self, notices: Sequence[Notice], idf: Mapping[str, float]):
        self._vocabulary = _vocabulary(notices)
        word_to_id = {
            word: word_id for word_id, word in enumerate(self._vocabulary.to_pylist())
        }
        self._templates = [
            _build_template(notice, word_to_id, idf) for notice in notices
        ]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._is_anchor, self._is_rarest = np.zeros((2, len(word_to_id) + 1), bool)
        for template_id, template in enumerate(self._templates):
            self._is_rarest[template.words[template.phrases[0].anchors[0]]] = True
            for pos in (pos for phrase in template.phrases for pos in phrase.anchors):
                self._is_anchor[template.words[pos]] = True
                self._postings[template.words[pos]].append((template_id, pos))

    def scan(self, texts: pa.Array, min_score: float) -> list:
        """Return each text's word count and matches. Only texts containing a notice's rarest anchor are searched."""
        words = EncodedWords.of(texts, DROP_PUNCTUATION)
        word_ids = _word_ids(words, self._vocabulary)
        matches = [[] for _ in range(len(texts))]
        candidate_rows = (
            np.searchsorted(
                words.offsets, np.flatnonzero(self._is_rarest[word_ids]), side="right"
            )
            - 1
        )
        for row in candidate_rows[run_starts(candidate_rows)]:
            matches[row] = self._search(
                word_ids[words.offsets[row] : words.offsets[row + 1]], min_score
            )
        return [words.counts(), matches]

    def _search(
        self, word_ids: np.ndarray, min_score: float
    ) -> list[tuple[str, int, float]]:
        words = word_ids.tolist()
        starts = defaultdict(set)
        best_scores = {}
        for text_pos in np.flatnonzero(self._is_anchor[word_ids]).tolist():
            for template_id, anchor_pos in self._postings[words[text_pos]]:
                starts[template_id, anchor_pos].add(text_pos - anchor_pos)
        for template_id in {template_id for template_id, _ in starts}:
            template = self._templates[template_id]
            candidates = [
                set.intersection(*(starts[template_id, pos] for pos in phrase.anchors))
                for phrase in template.phrases
            ]
            for pos, score in _match_template(template, candidates, words):
                best_scores[pos, template.label] = max(
                    score, best_scores.get((pos, template.label), 0)
                )
        return [
            (label, pos, score)
            for (pos, label), score in sorted(best_scores.items())
            if score >= min_score
        ]


def index_licenses(
    docs_df: DataFrame, notices: Sequence[Notice] = NOTICES
) -> LicenseIndex:
    """Build the notice index using IDF computed over all of ``docs_df``. Collects one count per word to the driver."""
    vocabulary = _vocabulary(notices)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_ids = len(vocabulary) + 1
        counts = np.zeros(num_ids, np.int64)
        for texts in (
            texts for batch in batches for texts in iter_text_chunks(batch.column(0))
        ):
            words = EncodedWords.of(texts, DROP_PUNCTUATION)
            pairs = np.sort(
                np.repeat(num_ids * np.arange(len(texts)), words.counts())
                + _word_ids(words, vocabulary)
            )
            counts += np.bincount(pairs[run_starts(pairs)] % num_ids, minlength=num_ids)
        yield pa.record_batch({"word": vocabulary, "holders": counts[:-1]})

    counts_df = docs_df.select(text_of("text")).mapInArrow(
        count_doc_freqs, "word STRING, holders BIGINT"
    )
    doc_freqs = dict(counts_df.groupBy("word").sum("holders").collect())
    num_docs = docs_df.count()
    idf = {
        word: math.log((num_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary.to_pylist()
    }
    return LicenseIndex(notices, idf)


def with_licenses(
    docs_df: DataFrame, index: LicenseIndex, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of (``label``, ``word``, ``score``) sorted by word, then label.

    ``word`` is the zero-based position of the first mandatory phrase. ``score`` is the fraction of the notice's words
    found near their expected positions. All occurrences are reported, and a passage may match both a licence and its
    family. If several templates for a label match at the same position, the highest score is kept.

    Null or empty texts have no words and no matches. Long texts are not truncated.
    All rows are preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    fields = pa.struct({"n_words": pa.int64(), "licenses": _LICENSES})
    return map_texts(docs_df, fields, lambda texts: index.scan(texts, min_score))


def _split_words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().translate(DROP_PUNCTUATION).split()]


def _vocabulary(notices: Sequence[Notice]) -> pa.Array:
    return pa.array(
        sorted({word for notice in notices for word in _split_words(notice.wording)}),
        pa.string(),
    )


def _word_ids(words: EncodedWords, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index. Out-of-vocabulary words map to ``len(vocabulary)``."""
    indices = pc.index_in(words.distinct, vocabulary.cast(words.distinct.type))
    return indices.fill_null(len(vocabulary)).to_numpy()[words.codes]


def _build_template(
    notice: Notice, word_to_id: Mapping[str, int], idf: Mapping[str, float]
) -> _Template:
    words, phrases = [], []
    for i, segment in enumerate(re.split(r"[\[\]]", notice.wording)):
        positions = range(len(words), len(words) + len(_split_words(segment)))
        words += _split_words(segment)
        if i % 2 and positions:
            phrases.append(
                _Phrase(
                    positions,
                    sorted(positions, key=lambda pos: -idf[words[pos]])[
                        :_ANCHORS_PER_PHRASE
                    ],
                )
            )
    if not phrases:
        raise ValueError(
            f"The notice of {notice.label} has no mandatory phrase in brackets."
        )
    phrases.sort(key=lambda phrase: -idf[words[phrase.anchors[0]]])
    return _Template(notice.label, [word_to_id[word] for word in words], phrases)


def _match_template(
    template: _Template, candidates: list[set[int]], words: list[int]
) -> Iterator[tuple[int, float]]:
    """Yield (first phrase position, score) for each match, given each phrase's candidate notice start positions."""
    verified = {}
    for phrase, starts in zip(template.phrases, candidates):
        offset, stop = phrase.places.start, phrase.places.stop
        phrase_ids = template.words[offset:stop]
        verified[offset] = {
            pos
            for pos in starts
            if pos + offset >= 0 and words[pos + offset : pos + stop] == phrase_ids
        }
    first_offset = min(verified)
    for start in verified[first_offset]:
        if all(
            not starts.isdisjoint(range(start - SLACK, start + SLACK + 1))
            for starts in verified.values()
        ):
            expected = enumerate(template.words, start)
            num_matched = sum(
                word in words[max(pos - SLACK, 0) : max(pos + SLACK + 1, 0)]
                for pos, word in expected
            )
            yield start + first_offset, num_matched / len(template.words)
