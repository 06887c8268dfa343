"""DuckDB SQL equivalents of the column functions, used by the tests' reference queries in the ``sql`` modules."""

from __future__ import annotations

from scorebox.functions.text import MISSING_MARKERS

MISSING_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
WHITESPACE_REGEX = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return (
        f"regexp_replace({text}, '^{WHITESPACE_REGEX}+|{WHITESPACE_REGEX}+$', '', 'g')"
    )


def day(text: str) -> str:
    """Return SQL that parses a year-month-day string as a date."""
    date_regex = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return f"CASE WHEN regexp_full_match({text}, '{date_regex}') THEN TRY_CAST({text} AS DATE) END"


def number(text: str) -> str:
    """Return SQL that parses a decimal string as a double."""
    return f"CASE WHEN regexp_full_match({text}, ' *[-+0-9.eE]+ *') THEN TRY_CAST({text} AS DOUBLE) END"


def to_exact_int(value: str) -> str:
    """Return SQL that casts a double to an int, or to null if it is fractional or overflows."""
    return f"CASE WHEN {value} = floor({value}) THEN TRY_CAST({value} AS INT) END"


def round_quotient(numerator: str, denominator: str, decimal_places: int) -> str:
    """Return SQL that rounds an exact quotient to ``decimal_places``, with ties away from zero."""
    scale = 10**decimal_places
    scaled_quotient = f"(2 * {scale} * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({scaled_quotient}))::DOUBLE / {scale}"


def total(value: str) -> str:
    """Return SQL that sums an expression, treating nulls as 0."""
    return f"coalesce(sum({value}), 0)::BIGINT"


def count(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def resolve_team_alias(team: str) -> str:
    """Return SQL that resolves a team alias to the current team name."""
    return (
        f"coalesce((SELECT new_name FROM team_aliases WHERE old_name = {team}), {team})"
    )
