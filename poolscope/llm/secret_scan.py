"""Detect and redact credentials in text.

Three fixed regex patterns catch the obvious cases. In addition, any long run of characters used in credentials is a
candidate, and is reported if it is much more likely under a learned credential format than as ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from poolscope.llm.columns import map_texts
from poolscope.llm.credentials import (
    MIN_LENGTH,
    CredentialFormat,
    best_format,
    learn_formats,
    generate_synthetic_credentials,
)

# Maps each kind to a regex whose last group captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
MIN_LOG_ODDS = 5.0
PLACEHOLDER = "[REDACTED]"

_RUN_PATTERN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}")
# A run (such as a path) can contain several candidates, so match the URL-safe and Base64 alphabets separately.
_CANDIDATE_PATTERNS = [
    re.compile(f"[A-Za-z0-9{symbols}]{{{MIN_LENGTH},}}") for symbols in ("_-", "+/")
]
_WORD_OR_NUMBER = re.compile("[A-Z]?[a-z]+|[0-9]+")
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
            "opening": pa.int64(),
        }
    )
)

_Secret = tuple[str, int, int, float | None, int]


def learn_corpus_formats(docs: DataFrame) -> list[CredentialFormat]:
    """Learn credential formats from synthetic examples of public formats and from regex matches in ``docs``.

    Formats learned from ``docs`` are named ``like_KIND``. They detect corpus-specific credentials without a keyword.
    """

    def extract_examples(texts: pa.Array) -> list:
        return [[list(_labelled_values(text)) for text in texts.to_pylist()]]

    schema = pa.struct(
        {
            "examples": pa.list_(
                pa.struct({"kind": pa.string(), "credential": pa.string()})
            )
        }
    )
    examples = map_texts(docs.select("text"), schema, extract_examples).select(
        inline("examples")
    )
    return learn_formats(
        examples.union(generate_synthetic_credentials(docs.sparkSession))
    )


def with_secrets(
    docs: DataFrame,
    formats: Sequence[CredentialFormat],
    min_log_odds: float = MIN_LOG_ODDS,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end``, format ``log_odds`` and ``opening`` of each detected secret.

    ``start`` is the offset of the secret value and ``opening`` is the offset of the full match. They differ only for
    assignments, where the match starts at the keyword.

    Offsets are in code points and ``end`` is exclusive. Secrets are sorted by ``start``; on ties, regex matches come
    first, in ``PATTERNS`` order. Spans may overlap, but a candidate also found by a regex is reported only as the
    regex match. ``log_odds`` is null if no format fits. If ``formats`` is empty, only regex matches are reported.

    Null or empty texts have no secrets, and long texts are scanned in full.
    All rows are preserved, including duplicates. Input columns with the same name as an output are overwritten.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            [find_secrets(text, formats, min_log_odds) for text in texts.to_pylist()]
        ]

    return map_texts(docs, pa.struct({"secrets": _SECRETS_TYPE}), scan_batch)


def with_redacted_text(
    docs: DataFrame,
    formats: Sequence[CredentialFormat],
    min_log_odds: float = MIN_LOG_ODDS,
) -> DataFrame:
    """Add ``redacted``: the text with one ``PLACEHOLDER`` per group of overlapping secrets, or null if it has none."""

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                _redact(text, find_secrets(text, formats, min_log_odds))
                for text in texts.to_pylist()
            ]
        ]

    return map_texts(docs, pa.struct({"redacted": pa.string()}), redact_batch)


def find_secrets(
    text: str, formats: Sequence[CredentialFormat], min_log_odds: float = MIN_LOG_ODDS
) -> list[_Secret]:
    """Return the secrets in a single text. See ``with_secrets`` for the fields and ordering."""
    matches = list(_pattern_matches(text))
    matched_spans = {span for _, span, _ in matches}
    best_fits = {
        span: best_format(formats, text[slice(*span)])
        for span in sorted(matched_spans | set(_find_candidate_spans(text)))
    }
    secrets = [
        (kind, *span, best_fits[span] and best_fits[span][0], match_start)
        for kind, span, match_start in matches
    ]
    for span, fit in best_fits.items():
        if fit and fit[0] >= min_log_odds and span not in matched_spans:
            secrets.append((fit[1], *span, fit[0], span[0]))
    return sorted(secrets, key=lambda secret: secret[1])


def _pattern_matches(text: str) -> Iterator[tuple[str, tuple[int, int], int]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, (start, end), match.start()


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for run in _RUN_PATTERN.finditer(text):
        for pattern in _CANDIDATE_PATTERNS:
            for candidate in pattern.finditer(text, *run.span()):
                if not _WORD_OR_NUMBER.fullmatch(candidate[0]):
                    yield candidate.span()


def _labelled_values(text: str) -> Iterator[tuple[str, str]]:
    """Yield labeled training examples from the regex matches.

    Values must have at least two separate digit runs, since passphrases would train formats to match ordinary words.
    """
    for kind, (start, end), _ in _pattern_matches(text):
        if re.search("[0-9][^0-9]+[0-9]", text[start:end]):
            yield f"like_{kind}", text[start:end]


def _redact(text: str, secrets: list[_Secret]) -> str | None:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if secrets else None
