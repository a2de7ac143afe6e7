"""Search terms: mode, validation and the Java pattern each term is matched with.

Terms are typed by users and searched unescaped, as regular expressions in the Java dialect, unless the
request asks for literal mode. Validation runs in the JVM with the same regex engine the scan uses, so a term
that passes here compiles in the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive with Unicode case folding; UNIX_LINES, so '.' stops only at '\n'.
REGEX_FLAGS = "(?iud)"
LITERAL_FLAGS = "(?iu)"
# The pattern matches from the end of the last match over escapes and quoted parts to the next '{' that opens no {n},
# {n,} or {n,m} quantifier and no \p{..}, \P{..} or \x{..}.
QUOTED = r"\\Q.*?(?:\\E|\z)"
LITERAL_BRACE = rf"(?s)\G((?:{QUOTED}|\\[pPx]\{{[^}}]*\}}|\\.|\{{\d+(?:,\d*)?\}}|[^\\{{]++)*+)\{{"
ESCAPED_BRACE = r"$1\\{"
# A term that starts with a quantifier has nothing to repeat.
LEADING_QUANTIFIER = r"^([*+?]|\{[0-9]+(,[0-9]*)?\})"
# An odd number of backslashes at the very end escapes nothing.
TRAILING_BACKSLASH = r"(?s)(^|[^\\])(\\\\)*\\\z"
MODE_SPACE = r"^\s+|\s+$"

MODES = ("regex", "literal")


def mode_used(mode: Column) -> Column:
    """Mode trimmed and lower-cased; a missing mode means regex (old clients)."""
    return F.coalesce(F.lower(F.regexp_replace(mode, MODE_SPACE, "")), F.lit("regex"))


def _java_pattern(term: Column) -> Column:
    return F.concat(F.lit(REGEX_FLAGS), F.regexp_replace(term, LITERAL_BRACE, ESCAPED_BRACE))


def term_problem(term: Column, mode: Column) -> Column:
    """Why a (term, mode) pair would be rejected, or null when it is searchable.

    ``mode`` is an already normalised mode (see :func:`mode_used`). Checks, first that applies:
    missing, bad_mode, and for regex terms leading_quantifier, trailing_backslash, invalid.
    """
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"),
                             F.coalesce(_java_pattern(term), F.lit("")))
    return (
        F.when(term.isNull(), F.lit("missing"))
        .when(~mode.isin(*MODES), F.lit("bad_mode"))
        .when(mode == F.lit("literal"), F.lit(None).cast("string"))
        .when(term.rlike(LEADING_QUANTIFIER), F.lit("leading_quantifier"))
        .when(term.rlike(TRAILING_BACKSLASH), F.lit("trailing_backslash"))
        .when(compiled.isNull(), F.lit("invalid"))
    )


def search_pattern(term: Column, mode: Column) -> Column:
    """The Java pattern a valid term is matched with: the term itself in regex mode, quoted in literal mode."""
    quoted = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("quote"), term)
    return (F.when(term.isNull(), F.lit(None).cast("string"))
            .when(mode == F.lit("literal"), F.concat(F.lit(LITERAL_FLAGS), quoted))
            .otherwise(_java_pattern(term)))


# A pattern with one of these is not taken apart: escapes, character classes, and groups that set flags or look around.
NOT_TAKEN_APART = r"\\|\[|\(\?"
INNERMOST_GROUP = r"\([^()]*\)"
GROUP_DEPTH = 3
# Anything that is repeated may be missing or stand apart from what follows it.
REPEATED = r"(?s).(?:[*+?]|\{\d+(?:,\d*)?\})+"


def required_text(term: Column, mode: Column) -> Column:
    """ASCII texts, one a line and in lower case, that every match of a valid term contains. Empty where none is known."""
    rest = term
    for _ in range(GROUP_DEPTH):
        rest = F.regexp_replace(rest, INNERMOST_GROUP, "\n")
    rest = F.regexp_replace(F.regexp_replace(rest, REPEATED, "\n"), r"[.^$]", "\n")
    known = ~term.rlike(NOT_TAKEN_APART) & ~rest.rlike(r"[|()]")
    texts = F.when(mode == F.lit("literal"), term).when(known, rest).otherwise(F.lit(""))
    return F.lower(F.regexp_replace(texts, r"[^\x20-\x7E]", "\n"))


def matches_any(columns: list[Column], pattern: Column) -> Column:
    """True when any column, each on its own, contains a match; null values never match."""
    tests = [F.coalesce(F.regexp_like(c, pattern), F.lit(False)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
