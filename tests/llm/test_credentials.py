"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, count_rows_by, documents
from transitloom.llm.credentials import (
    STRONG_RULES,
    WEAK_RULES,
    MatchRole,
    find_secrets,
)
from transitloom.llm.queries import secret_spans

# Fake test values: they match the format of real credentials but grant no access.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP01" * 2
FAKE_SECRET_KEY = "Made/Up+" * 5
ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASELINE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
TEXT_FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY_ID,
        "AKIA12",
        FAKE_SECRET_KEY,
        "0123abcd" * 4,
        "abc123",
        "ToKen = '",
        "api_key:",
        "password=",
    ),
    *(
        "user=nobody",
        "host: db.example:5432",
        "pg://me:madeup@db.example/x",
        "toKen=",
        "ſecret=",
    ),
    *(" ", " ", " ", "\n", "\n \n", "\n[other]", "🙂", "é", "x" * 30, " y" * 70),
]


def random_texts() -> list[tuple]:
    rng = Random(0)
    return [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(400)
    ]


def find_secrets_brute_force(text: str, max_distance: int) -> list[tuple]:
    scope_ends = [match.start() for match in re.finditer(r"\n(?= *\n|\[)", text)]
    candidates = [
        (
            *match.span(1),
            rule_index,
            rule,
            sum(scope_end <= match.start(1) for scope_end in scope_ends),
        )
        for rule_index, rule in enumerate(STRONG_RULES + WEAK_RULES)
        for match in re.finditer(f"{rule.lead}({rule.value})", text, re.ASCII)
        if len(match[1]) >= rule.shortest
    ]
    findings = []
    for start, end, rule_index, rule, scope in candidates:
        linked = any(
            (other_rule.role is MatchRole.SECRET) != (rule.role is MatchRole.SECRET)
            and other_scope == scope
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, other_end, _, other_rule, other_scope in candidates
        )
        if linked or not rule.weak:
            findings.append((start, rule_index, end, linked))
    return sorted(findings)


@pytest.mark.parametrize("reach", [0, 200])
def test_linked_findings_match_brute_force(spark, reach):
    rows = random_texts()
    findings_by_doc = dict(find_secrets(documents(spark, rows), reach=reach).collect())
    for doc_id, text in rows:
        findings = [
            (finding.start, finding.rule, finding.end, finding.linked)
            for finding in findings_by_doc[doc_id]
        ]
        assert findings == find_secrets_brute_force(text, reach), text


def test_weak_match_requires_nearby_complementary_match(spark):
    texts = [
        FAKE_SECRET_KEY,
        "user=nobody host=db.example",
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}",
    ]
    texts += [
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}",
        "see https://example.org",
        "pg://me:madeup@db.example",
    ]
    results = (
        find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [" ".join(finding.kind for finding in row.findings) for row in results] == [
        *("", "", "access key", "access"),
        *("access", "", "url_password url_host"),
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_strong_findings_are_counted_and_hashed(spark, tmp_path, capsys, is_empty):
    repeated_rows = [(None, f"token={'ab' * 20}")] * 2 + [
        (7_000, f"{FAKE_ACCESS_KEY_ID} 🙂 " * 5_000)
    ]
    rows = [] if is_empty else [*random_texts(), *EDGE_CASE_TEXTS, *repeated_rows]
    expected = Counter()
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, min_length)) in enumerate(
                BASELINE_RULES.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[1]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
            digest,
        ] += 1
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = secret_spans(spark, str(tmp_path))
    assert count_rows_by(result_df, *result_df.columns[:5]) == expected
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    rows = [(1, f"🙂 Token = '{'ab' * 16}' user=nobody")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_spans(spark, str(tmp_path)).first()
    assert result.spans == "assign:2:43,hex:11:43,user:50:56"
    assert result.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
