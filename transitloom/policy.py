"""Policy that controls how strictly feeds are parsed and validated.

The policy is read from the Spark session config, so all batch and streaming jobs in a deployment
handle feeds consistently.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from transitloom.functions.values import NULL_TOKENS

NULL_TOKENS_SETTING = "spark.transitloom.nullTokens"
TOLERATED_SETTING = "spark.transitloom.tolerate"

# Cases that GTFS allows but the stored data model doesn't, mapped to SQL predicates that match the
# resulting violations: services missing from the calendar, modes missing from the lookup table,
# and multiple rules for the same fare and route.
TOLERANCES = {
    "dated_services": """
        rule = 'missing_input' AND table_name = 'calendar'
        OR rule = 'foreign_key' AND column_names = 'service_id'
    """,
    "extended_modes": "rule = 'foreign_key' AND column_names = 'route_type'",
    "several_fare_rules": "rule = 'primary_key' AND table_name = 'fare_rules'",
}


@dataclass(frozen=True)
class ValidationPolicy:
    """Feed parsing and validation options. The defaults are strict.

    Attributes:
        null_tokens: Strings that are parsed as null. Configured as a JSON array, such as ``[""]``.
        tolerated: Keys of ``TOLERANCES``, configured as a comma-separated list. Matching
            violations are still reported but do not cause the feed to be rejected.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    tolerated: tuple[str, ...] = ()

    def __post_init__(self):
        if unknown := set(self.tolerated) - TOLERANCES.keys():
            raise ValueError(
                f"Cannot tolerate {sorted(unknown)}, only {list(TOLERANCES)}"
            )
        if not self.null_tokens or not set(self.null_tokens) <= set(NULL_TOKENS):
            raise ValueError(f"The null tokens must be one or more of {NULL_TOKENS}")

    @classmethod
    def of(cls, spark: SparkSession) -> ValidationPolicy:
        """Build the policy from the session config."""
        tokens = json.loads(
            spark.conf.get(NULL_TOKENS_SETTING, json.dumps(NULL_TOKENS))
        )
        tolerated = spark.conf.get(TOLERATED_SETTING, "").replace(",", " ").split()
        return cls(tuple(tokens), tuple(tolerated))

    def rejects(self) -> Column:
        """Return a predicate that is true for violations that cause their feed to be rejected."""
        is_tolerated = " OR ".join(
            ["false", *(f"({TOLERANCES[name]})" for name in self.tolerated)]
        )
        return expr(f"({is_tolerated}) IS NOT TRUE")
