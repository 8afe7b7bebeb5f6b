"""Key vocabularies and patterns of `key: value` metadata blocks, and typed values.

One extractor (casebook.functions.sqlexpr.block_fields) serves every block kind
(case HFM blocks, evidence META blocks, issue blocks, plan and suite blocks):
keys are compared after normalisation (trimmed, lower-cased, `_` and spaces
turned into `-`), a missing key is NULL (never text of a neighbouring key), and
lines that were glued together are split again before every known key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Normalised keys that may start a new line inside a glued value.
KNOWN_KEYS = [
    "cycle", "cycle-date", "severity", "assignee", "status", "issue-id", "created-date",
    "requirementid", "priority", "tags", "scenario-type", "execution-type", "plan-name",
    "plan-date", "created-by", "suite-name", "suite-date", "test-case-id", "title", "role",
]

#: Keys before which a glued metadata line is broken (as written by authors).
GLUED_KEYS = [
    "Tags", "Scenario Type", "Priority", "requirementID", "cycle-date", "cycle", "severity",
    "assignee", "status", "issue_id", "plan-name", "plan-date", "created-by", "suite-name",
    "suite-date",
]


def _raw_key_pattern(key: str) -> str:
    """Regex for how a key may be written: any case, `-`, `_` or a space between words."""
    words = key.replace("_", "-").replace(" ", "-").split("-")
    return "[-_ ]".join(words)


def _alternation(keys: list[str]) -> str:
    pats = sorted({_raw_key_pattern(k) for k in keys}, key=len, reverse=True)
    return "(?:" + "|".join(pats) + ")"


#: Split point inside a value: white space followed by a known key and a colon.
VALUE_SPLIT_RE = "(?i)[ \\t]+(?=" + _alternation(KNOWN_KEYS) + "[ \\t]*:)"
#: Run of blanks after text on the same line, before a known key and a colon.
GLUE_RE = "(?i)(?<=\\S)[ \\t]+(?=" + _alternation(GLUED_KEYS) + ":)"


def delimit_glued(code: Column) -> Column:
    """Put a line break before each known key that follows other text on a line."""
    return F.regexp_replace(code, GLUE_RE, "\n")


def strict_date(text: Column, fmt: str = "MM-dd-yyyy") -> Column:
    """Parse `text` strictly as `fmt` (digits with exact widths), else NULL."""
    shape = r"^\d{2}-\d{2}-\d{4}$" if fmt == "MM-dd-yyyy" else r"^\d{4}-\d{2}-\d{2}$"
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))
