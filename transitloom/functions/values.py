"""Cleaning rules that parse raw strings into typed values. Unparseable input becomes null.

Each function takes a column name and returns a SQL expression string. The rules are applied to
about seventy columns on every load and again during validation, and sending one string to the JVM
is much faster than a chain of ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Sequence

# Missing-value markers written by spreadsheets and data tools, matched exactly.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}+(?:\.0)?\z"

# A number is an integer if and only if rounding preserves all its significant digits. Unlike
# comparing doubles or decimals, this check works for input of any length.
_ROUNDED_SQL = """
    if(abs(try_cast(it AS DOUBLE)) < 1, 0L, try_cast(try_cast(it AS DECIMAL(19, 0)) AS BIGINT))
"""
_EXACT_INTEGER_SQL = f"""
    CASE WHEN btrim(regexp_replace(it, '[eE].*|[^0-9]', ''), '0') = btrim(string({_ROUNDED_SQL}), '-0')
         THEN {_ROUNDED_SQL} END
"""

_TWO_DIGIT_HOUR_PATTERN = r"\A[0-9]{2}:"
_ONE_DIGIT_HOUR_PATTERN = r"\A[0-9]:[^:]*+:[^:]*+\z"
_TWO_COLONS_PATTERN = r"\A[^:]*+:[^:]*+:[^:]*+\z"
# Group 1 captures the minus sign of a non-zero hour; group 2 the digits without leading zeros.
_ANY_HOUR_PATTERN = r"\A *+(?:\+|-(?=0++ *+:)|(-))?+(?:0(?=[0-9]))*+([0-9]++) *+:"
_NORMALISE_HOUR_SQL = rf"""
    CASE WHEN it RLIKE r'{_ANY_HOUR_PATTERN}'
         THEN regexp_replace(regexp_replace(it, r'{_ANY_HOUR_PATTERN}', '$1$2:'), r'\A(?=[0-9]:)', '0') END
"""


def is_null_token(col_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Check whether the string is a missing-value marker."""
    return f"({col_name} IN ({', '.join(map(repr, null_tokens))}))"


def is_number(col_name: str) -> str:
    """Check whether the string is a decimal number. A plain cast also accepts ``1d`` or ``inf``."""
    return f"({col_name} RLIKE r'{_NUMBER_PATTERN}')"


def to_text(col_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace null tokens with null, leaving other strings unchanged."""
    return f"if({is_null_token(col_name, null_tokens)}, NULL, {col_name})"


def to_real(col_name: str) -> str:
    """Parse a decimal number as the nearest double. Non-finite results become null."""
    value = f"try_cast({col_name} AS DOUBLE)"
    return f"if({is_number(col_name)} AND abs({value}) < double('inf'), {value}, NULL)"


def to_integer(col_name: str) -> str:
    """Parse an exact 64-bit integer, accepting forms such as ``3``, ``3.0`` and ``1e2``."""
    return f"""
        CASE WHEN {col_name} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN bigint(substring_index({col_name}, '.', 1))
             WHEN {is_number(col_name)} THEN {_without_codegen(_EXACT_INTEGER_SQL, col_name)}
        END
    """


def zero_pad_time(col_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Zero-pad the hour to at least two digits, so that times sort correctly as strings.

    Null tokens and times with a non-integer hour become null. Any other string without exactly
    two colons is left unchanged.
    """
    return f"""
        CASE WHEN {col_name} RLIKE r'{_TWO_DIGIT_HOUR_PATTERN}' THEN {col_name}
             WHEN {col_name} RLIKE r'{_ONE_DIGIT_HOUR_PATTERN}' THEN '0' || {col_name}
             WHEN {col_name} RLIKE r'{_TWO_COLONS_PATTERN}' THEN {_without_codegen(_NORMALISE_HOUR_SQL, col_name)}
             ELSE {to_text(col_name, null_tokens)}
        END
    """


def _without_codegen(body: str, value: str) -> str:
    """Evaluate a long, rarely taken branch outside codegen, with ``it`` bound to ``value``.

    When the branch is inlined, a table's cleaning compiles to a single method that exceeds the
    JVM's 8,000-byte JIT limit and runs three times slower. Spark never inlines a lambda, and it
    compiles the enclosing projection into many small methods.
    """
    return f"transform(array({value}), it -> {body})[0]"
