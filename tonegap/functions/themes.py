"""Theme rules that decide whether an article is about the economy.

Matching is case-sensitive substring matching on the semicolon-separated theme
list, so ``econ_x`` or ``Market_watch`` never match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Backfill rule: SQL LIKE patterns.  In "%ECON_%" the underscore is a wildcard, so
# it means "ECON followed by at least one more character".
BACKFILL_THEME_PATTERNS = ("%ECON_%", "%FINANCE%", "%STOCK%", "%MARKET%")

# Live rule: literal substrings.
LIVE_THEME_WORDS = ("ECON", "FINANCE", "STOCK", "MARKET", "TAX", "WB_", "GENERAL_BUSINESS", "WORLDBANK")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def econ_backfill(themes: Column, patterns: tuple[str, ...] = BACKFILL_THEME_PATTERNS) -> Column:
    """True when ``themes`` matches any backfill LIKE pattern; false for null or empty.

    Patterns of the form ``%WORD_%`` ("WORD followed by one more character")
    are tested as "WORD occurs in the text without its last character", and
    ``%WORD%`` as a plain substring test, so no regular expression runs on
    the article table.
    """
    tests = []
    for p in patterns:
        core = p.strip("%")
        if core.endswith("_") and "_" not in core[:-1] and "%" not in core:
            word = core[:-1]
            tests.append(themes.substr(F.lit(1), F.length(themes) - 1).contains(word))
        elif "_" not in core and "%" not in core:
            tests.append(themes.contains(core))
        else:
            tests.append(themes.like(p))
    return F.coalesce(_any(tests), F.lit(False))


def econ_live(themes: Column, words: tuple[str, ...] = LIVE_THEME_WORDS) -> Column:
    """True when ``themes`` contains any live theme word; false for null or empty."""
    hit = _any([themes.contains(w) for w in words])
    return F.coalesce((F.length(themes) > 0) & hit, F.lit(False))
