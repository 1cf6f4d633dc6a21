"""Tests for secret patterns, credential format inference and redaction. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from poolscope.llm.automata import Automaton
from poolscope.llm.credentials import (
    PUBLIC_FORMAT_SPECS,
    learn_formats,
    generate_synthetic_credentials,
)
from poolscope.llm.queries import secret_findings
from poolscope.llm.secret_scan import (
    PATTERNS,
    learn_corpus_formats,
    find_secrets,
    with_redacted_text,
    with_secrets,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

HEX = "0123456789abcdef0123456789abcdef"
_CASE_INSENSITIVE_KEYWORD_PATTERN = "".join(
    f"[{c}{c.upper()}]" if c.isalpha() else c
    for c in "password|passwd|secret|token|api_?key"
)


def find_expected_secrets(text: str | None, whole_matches: bool = False) -> list[str]:
    patterns = [
        (
            "assign",
            rf"""({_CASE_INSENSITIVE_KEYWORD_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def generate_random_keys(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["zq-" + "".join(rng.choices("GHJKLM456789", k=20)) for _ in range(count)]


@pytest.fixture(scope="module")
def formats(spark):
    return learn_formats(generate_synthetic_credentials(spark))


def test_state_merging_preserves_prefix_and_collapses_random_suffix_into_loop():
    automaton = Automaton.infer(generate_random_keys(0, 500))
    assert len(automaton.moves) == 4
    expected_log_likelihood = 20 * math.log(20 / 21 / 12) + math.log(1 / 21)
    assert automaton.log_likelihood(generate_random_keys(1, 1)[0]) == pytest.approx(
        expected_log_likelihood, rel=0.02
    )
    assert automaton.log_likelihood("qz-GHJKLM456789GHJKLM45") == -math.inf
    assert all(
        sum(math.exp(log_prob) for log_prob, _ in transitions.values())
        == pytest.approx(1)
        for transitions in automaton.moves
    )


def test_incompatible_states_are_not_merged():
    rng = random.Random(5)
    samples = [
        "".join(rng.choice("ab") + rng.choice("01") for _ in range(rng.randint(1, 9)))
        for _ in range(2000)
    ]
    automaton = Automaton.infer(samples)
    assert automaton.log_likelihood("a0b1" * 10) > -math.inf
    assert (
        automaton.log_likelihood("a0ab") == automaton.log_likelihood("a01") == -math.inf
    )


def test_patterns_match_brute_force(spark, formats):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀 token = "{HEX}" and {HEX[:23]} or {HEX[:24]}',
        "PassWord: abcde, passwd='abcdef' API_KEY=a/b+c=d apikey :  x_y.z-w",
        "token=token: abcdefgh secret=token=abcdefgh ſecret=abcdefgh toKen=abcdefgh secret\t=abcdefgh",
        f"AKIA{'A' * 15} xAKIA{'B' * 16}y AKIAAKIA{'1' * 30}",
    ]
    secrets_by_doc = collect_by_doc_id(
        with_secrets(
            with_conflicting_columns(make_docs_df(spark, texts), "secrets"), formats
        ),
        "secrets",
    )
    formatted_spans = [
        [
            "{kind}:{start}:{end}".format(**secret)
            for secret in secrets
            if secret["kind"] in PATTERNS
        ]
        for secrets in secrets_by_doc
    ]
    assert formatted_spans == [find_expected_secrets(text) for text in texts]


def test_detects_unseen_credentials_by_format(spark, formats):
    unseen_credentials = collect_sorted_tuples(
        generate_synthetic_credentials(spark, per_kind=100, seed=1)
    )
    for format_name in PUBLIC_FORMAT_SPECS:
        values = [value for kind, value in unseen_credentials if kind == format_name]
        findings = [
            [secret[:3] for secret in find_secrets(f"Use {value}.", formats)]
            for value in values
        ]
        assert (
            sum(
                (format_name, 4, 4 + len(value)) in secrets
                for value, secrets in zip(values, findings)
            )
            >= 95
        ), format_name


def test_ordinary_long_strings_are_not_flagged(formats):
    text = (
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBeanBuilder 4111111111111111 "
        "usr/share/applications/org/example/files THISLINEISWRITTENINCAPITALLETTERSONLYNOW npm_config_registry_url"
    )
    assert find_secrets(text, formats) == []


def test_learns_credential_format_from_corpus(spark):
    keys = generate_random_keys(2, 81)
    assignment_texts = [f"api_key: {key}" for key in keys[1:]]
    corpus_df = make_docs_df(
        spark,
        [f"the key {keys[0]} leaked", *assignment_texts, "secret=onlyaverylongphrase"],
    )
    [secret] = collect_by_doc_id(
        with_secrets(corpus_df, learn_corpus_formats(corpus_df)), "secrets"
    )[0]
    assert (secret["kind"], secret["start"], secret["end"]) == ("like_assign", 8, 31)


def test_redaction_merges_overlaps_and_removes_all_secrets(spark, formats):
    texts = [f'é token = "{HEX}.x" then {HEX}', "nothing here", None]
    redacted = collect_by_doc_id(
        with_redacted_text(make_docs_df(spark, texts), formats), "redacted"
    )
    assert redacted == ['é token = "[REDACTED]" then [REDACTED]', None, None]
    assert find_secrets(redacted[0], formats) == []


def test_learns_no_formats_from_insufficient_or_invalid_examples(spark):
    rows = [("a", HEX)] * 50 + [(None, key) for key in generate_random_keys(3, 50)]
    rows += [("b", None), ("b", ""), ("b", "x" * 10**5)]
    assert learn_formats(make_df(spark, "kind STRING, credential STRING", rows)) == []
    assert learn_formats(make_df(spark, "kind STRING, credential STRING", [])) == []
    assert with_secrets(make_docs_df(spark, []), []).isEmpty()


def test_reported_assignment_span_includes_keyword(spark, tmp_path):
    texts = [f'😀 token = "{HEX}"', f"AKIA{'B' * 16}TOKEN=abcdef", "secret=short", None]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:43,hex:11:43", "access:0:25,assign:20:32", "", ""]
    findings_df = secret_findings(spark, str(tmp_path))
    assert collect_sorted_tuples(findings_df, "doc_id", "spans", "base_sha256") == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected)
    ]


def test_secret_findings_on_sample_data(spark, sample_dir, sample_docs):
    findings = collect_by_doc_id(
        secret_findings(spark, sample_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for doc, (*counts, digest, spans) in zip(sample_docs, findings, strict=True):
        expected = find_expected_secrets(doc["text"], whole_matches=True)
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
        assert bool(spans) <= bool(expected or re.search("[0-9A-F]{32}", doc["text"]))
