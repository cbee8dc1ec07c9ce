"""Detect secrets in text and link the components of multi-part credentials.

Strong patterns are reported on their own. Weak patterns, such as a user name, a host or a random
40-character string, are common in harmless text and are reported only near a complementary match:
a secret near an identifier or endpoint, or vice versa. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from transitloom.llm.corpus import row_key
from transitloom.storage.scratch import materialize


class MatchRole(StrEnum):
    """The role of a match in a credential. ``BOUNDARY`` only marks the end of a scope."""

    SECRET = "secret"
    IDENTIFIER = "identifier"
    ENDPOINT = "endpoint"
    BOUNDARY = "boundary"


class DetectionRule(NamedTuple):
    """A regex detection rule. Its matches are leftmost and non-overlapping.

    Attributes:
        lead: Prefix pattern that must directly precede the value. Excluded from the span.
        value: Pattern for the reported span. Neither pattern may contain capturing groups.
        shortest: Minimum value length. Shorter matches are dropped.
        weak: Whether a match is reported only when a complementary match is nearby.
    """

    kind: str
    role: MatchRole
    lead: str
    value: str
    shortest: int = 1
    weak: bool = False


def _assignment_prefix(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_BASE64_CHAR = "[A-Za-z0-9+/]"
_URL_AUTHORITY_CHAR = r"""[^\s/:@"'<>]"""

STRONG_RULES = (
    DetectionRule(
        "assign",
        MatchRole.SECRET,
        _assignment_prefix("password|passwd|secret|token|api_?key"),
        "[A-Za-z0-9+/_.=-]+",
        shortest=8,
    ),
    DetectionRule("access", MatchRole.IDENTIFIER, "", "AKIA[A-Z0-9]+", shortest=16),
    DetectionRule("hex", MatchRole.SECRET, "", "[0-9a-f]{32,}"),
)
WEAK_RULES = (
    DetectionRule(
        "key",
        MatchRole.SECRET,
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{40}}(?!{_BASE64_CHAR}))(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])",
        f"{_BASE64_CHAR}{{40}}",
        weak=True,
    ),
    DetectionRule(
        "password",
        MatchRole.SECRET,
        _assignment_prefix(
            "pass(?:word|wd|phrase)?|pwd|secret|(?:access|account|secret)_?key"
        ),
        r"""[^\s"',;]{4,}""",
        weak=True,
    ),
    DetectionRule(
        "url_password",
        MatchRole.SECRET,
        f"://{_URL_AUTHORITY_CHAR}*:",
        r"[^\s/@]+(?=@)",
        weak=True,
    ),
    DetectionRule(
        "user",
        MatchRole.IDENTIFIER,
        _assignment_prefix(
            "user(?:_?name|_?id)?|login|uid|(?:client|app|key)_?id|account_?(?:name|sid)"
        ),
        "[A-Za-z0-9_.@-]{3,}",
        weak=True,
    ),
    DetectionRule(
        "host",
        MatchRole.ENDPOINT,
        _assignment_prefix("host(?:_?name)?|server|endpoint"),
        "[A-Za-z0-9.-]{3,}+(?!://)(?::[0-9]+)?",
        weak=True,
    ),
    DetectionRule(
        "url_host",
        MatchRole.ENDPOINT,
        r"://(?:[^\s/@]*@)?",
        "[A-Za-z0-9.-]{3,}(?::[0-9]+)?",
        weak=True,
    ),
)
# A scope is a paragraph or a section of a config file.
_SCOPE_END_RULE = DetectionRule(
    "scope_end", MatchRole.BOUNDARY, "", r"\n(?=[\x20\t\r]*\n|\[)"
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = STRONG_RULES + WEAK_RULES,
    reach: int = 200,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every input row, including duplicates.

    Each finding has ``start`` and ``end`` (zero-based code point offsets, end exclusive), the
    ``rule`` index, its ``kind`` and ``role``, and the ``weak`` and ``linked`` flags. The full
    match, including the rule's prefix, begins at ``match_start``. Findings are sorted by start,
    then rule, and findings from different rules may overlap. Null or empty text has no findings.
    Ids may be null, and other columns are ignored.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        reach: Maximum distance in characters between two linked matches in the same scope.
    """
    candidates = materialize(_find_candidate_matches(docs, [*rules, _SCOPE_END_RULE]))
    finding = struct(
        "start", "rule", "end", "kind", "role", "weak", "linked", "match_start"
    )
    findings = (
        _flag_linked_matches(candidates, reach)
        .filter("linked OR NOT weak")
        .groupBy("doc")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return (
        docs.select(row_key().alias("doc"))
        .join(findings, "doc", "left")
        .select("doc.doc_id", coalesce("findings", array()).alias("findings"))
    )


def _find_candidate_matches(
    docs: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Return every candidate match with its span and ``scope`` index.

    Spark SQL doesn't return the offsets of all matches, so they are computed as running sums of
    the match and gap lengths. This takes linear time regardless of the number of matches.
    """
    # Prefilter: a finding requires a strong match or a secret, and most documents have neither.
    prefilter_rules = [
        rule for rule in rules[:-1] if rule.role is MatchRole.SECRET or not rule.weak
    ]
    candidate_docs = docs.filter(
        array_max(
            array(*(rlike("text", _rule_pattern(rule)) for rule in prefilter_rules))
        )
    )
    matches = (
        candidate_docs.select(
            row_key().alias("doc"),
            inline(
                array(
                    *(
                        _measure(rule_index, rule)
                        for rule_index, rule in enumerate(rules)
                    )
                )
            ),
        )
        .select("*", posexplode("lengths").alias("match_no", "length"))
        .drop("lengths")
        .distinct()
    )
    rule_window = Window.partitionBy("doc", "rule").orderBy("match_no")
    doc_window = Window.partitionBy("doc").orderBy("start")
    is_boundary = col("role") == MatchRole.BOUNDARY.value
    return (
        matches.withColumn(
            "end", F.sum(expr("length.gap + length.whole")).over(rule_window)
        )
        .filter("length.value >= shortest")
        .withColumn("start", col("end") - col("length.value"))
        .withColumn("match_start", col("end") - col("length.whole"))
        .withColumn("scope", count_if(is_boundary).over(doc_window))
        .filter(~is_boundary)
        .drop("shortest", "match_no", "length")
    )


def _rule_pattern(rule: DetectionRule) -> Column:
    return lit(f"{rule.lead}({rule.value})")


def _measure(rule_index: int, rule: DetectionRule) -> Column:
    """Return rule metadata and the ``lengths`` of each match, its value and the preceding gap."""

    def string_lengths(texts: Column) -> Column:
        return transform(texts, lambda text: length(text))

    pattern = _rule_pattern(rule)
    return struct(
        lit(rule_index).alias("rule"),
        lit(rule.kind).alias("kind"),
        lit(rule.role.value).alias("role"),
        lit(rule.weak).alias("weak"),
        lit(rule.shortest).alias("shortest"),
        arrays_zip(
            string_lengths(split("text", pattern)).alias("gap"),
            string_lengths(regexp_extract_all("text", pattern, 0)).alias("whole"),
            string_lengths(regexp_extract_all("text", pattern, 1)).alias("value"),
        ).alias("lengths"),
    )


def _flag_linked_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``: whether the same scope has a complementary match within ``reach`` characters.

    The range join is implemented as an equi-join on bins of width ``reach + 1``. Matches of one
    rule don't overlap, so the number of matches per bin is bounded for any input.
    """

    def explode_bins(margin: int) -> Column:
        start = greatest(col("start") - margin, lit(0))
        end = col("end") + margin
        return explode(sequence(floor(start / (reach + 1)), floor(end / (reach + 1))))

    is_secret = col("role") == MatchRole.SECRET.value
    left = matches.select(
        "*", (~is_secret).alias("side"), explode_bins(reach).alias("bin")
    )
    right = matches.select(
        "doc",
        "scope",
        is_secret.alias("side"),
        explode_bins(0).alias("bin"),
        struct("start", "end").alias("other"),
    )
    linked = (
        left.join(right, ["doc", "scope", "side", "bin"])
        .filter(f"greatest(other.start - end, start - other.end) <= {reach}")
        .select("doc", "rule", "start", lit(True).alias("linked"))
        .distinct()
    )
    return matches.join(linked, ["doc", "rule", "start"], "left").fillna(
        {"linked": False}
    )
