"""Learn credential formats from labelled examples."""

from __future__ import annotations

import json
import math
import random
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from poolscope.llm.automata import Automaton
from poolscope.operators.ranking import top_per_key

MIN_LENGTH, MAX_LENGTH = 16, 512
MAX_CREDENTIAL_KINDS = 1000

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"
# Publicly documented credential formats. Each segment is a list of literals or an (alphabet, *lengths) tuple.
PUBLIC_FORMAT_SPECS = {
    "aws_secret": [(_ALPHANUMERIC + "+/", 40)],
    "aws_session": [["ASIA"], (string.ascii_uppercase + "234567", 16)],
    "github": [["ghp_", "gho_", "ghs_", "ghu_"], (_ALPHANUMERIC, 36)],
    "gitlab": [["glpat-"], (_URL_SAFE, 20)],
    "google": [["AIza"], (_URL_SAFE, 35)],
    "huggingface": [["hf_"], (string.ascii_letters, 34)],
    "npm": [["npm_"], (_ALPHANUMERIC, 36)],
    "slack": [
        ["xoxb-"],
        (string.digits, 10, 13),
        ["-"],
        (string.digits, 10, 13),
        ["-"],
        (_ALPHANUMERIC, 24),
    ],
    "stripe": [["sk_live_", "rk_live_"], (_ALPHANUMERIC, 24, 34)],
    "upper_hex": [(string.digits + "ABCDEF", 32, 40, 64)],
}

# Probability that adjacent characters share a character class in ordinary text (words, numbers, names and paths).
_SAME_CLASS_PROBABILITY = 0.8
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}


@dataclass(frozen=True)
class CredentialFormat:
    """The format of one credential kind. Observed length bounds are stored because automaton loops cannot enforce them."""

    kind: str
    shortest: int
    longest: int
    automaton: Automaton


def learn_formats(
    labelled_df: DataFrame, min_examples: int = 30, max_examples: int = 1000
) -> list[CredentialFormat]:
    """Infer one format per ``kind`` from the ``credential`` values and return the formats sorted by kind.

    Each format is fitted on at most ``max_examples`` distinct values, sampled by hash. Kinds with fewer than
    ``min_examples`` are skipped. Rows with a null, or a length outside ``MIN_LENGTH`` to ``MAX_LENGTH``, are ignored.
    """

    def fit_format(group: pa.Table) -> pa.Table:
        examples = group["credential"].to_pylist()
        lengths = [len(example) for example in examples]
        format_json = json.dumps(
            [min(lengths), max(lengths), Automaton.infer(examples).moves]
        )
        return pa.table(
            {
                "kind": group["kind"][:1],
                "examples": [len(examples)],
                "fitted": [format_json],
            }
        )

    non_null_df = labelled_df.select("kind", "credential").dropna()
    valid_df = non_null_df.where(length("credential").between(MIN_LENGTH, MAX_LENGTH))
    sample_df = top_per_key(
        valid_df.distinct(),
        ["kind"],
        [xxhash64("credential"), "credential"],
        max_examples,
        "place",
    )
    formats_df = sample_df.groupBy("kind").applyInArrow(
        fit_format, "kind STRING, examples BIGINT, fitted STRING"
    )
    rows = (
        formats_df.where(col("examples") >= min_examples)
        .orderBy("kind")
        .take(MAX_CREDENTIAL_KINDS + 1)
    )
    if len(rows) > MAX_CREDENTIAL_KINDS:
        raise ValueError(
            f"Every task holds all formats, so there may be at most {MAX_CREDENTIAL_KINDS} kinds of credentials."
        )
    parsed_rows = ((row.kind, *json.loads(row.fitted)) for row in rows)
    return [
        CredentialFormat(kind, min_len, max_len, Automaton(transitions))
        for kind, min_len, max_len, transitions in parsed_rows
    ]


def generate_synthetic_credentials(
    spark: SparkSession, per_kind: int = 500, seed: int = 0
) -> DataFrame:
    """Generate labelled examples from ``PUBLIC_FORMAT_SPECS``. The values are random, not real credentials."""
    rng = random.Random(seed)

    def generate_segment(spec: list | tuple) -> str:
        return (
            rng.choice(spec)
            if isinstance(spec, list)
            else "".join(rng.choices(spec[0], k=rng.choice(spec[1:])))
        )

    kinds = [kind for kind in PUBLIC_FORMAT_SPECS for _ in range(per_kind)]
    credentials = [
        "".join(map(generate_segment, PUBLIC_FORMAT_SPECS[kind])) for kind in kinds
    ]
    return spark.createDataFrame(pa.table({"kind": kinds, "credential": credentials}))


def best_format(
    formats: Sequence[CredentialFormat], candidate: str
) -> tuple[float, str] | None:
    """Return the most likely format's log odds against ordinary text and its kind, or None if no format matches."""
    eligible_formats = (
        fmt for fmt in formats if fmt.shortest <= len(candidate) <= fmt.longest
    )
    scores = (
        (fmt.automaton.log_likelihood(candidate), fmt.kind) for fmt in eligible_formats
    )
    log_likelihood, kind = max(scores, default=(-math.inf, None))
    return (
        None
        if log_likelihood == -math.inf
        else (log_likelihood - _background_log_likelihood(candidate), kind)
    )


def _background_log_likelihood(candidate: str) -> float:
    classes = [_CHAR_TO_CLASS.get(char, _CHAR_CLASSES[-1]) for char in candidate]
    switch_prob = (1 - _SAME_CLASS_PROBABILITY) / (len(_CHAR_CLASSES) - 1)
    class_probs = [
        1 / len(_CHAR_CLASSES),
        *(
            _SAME_CLASS_PROBABILITY if prev == curr else switch_prob
            for prev, curr in pairwise(classes)
        ),
    ]
    return sum(
        math.log(prob / len(char_class))
        for prob, char_class in zip(class_probs, classes)
    )
