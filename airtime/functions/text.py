"""Text functions on listing columns.  All comparisons are exact: no trimming or case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators in a guide's teams text.
VS_SEPARATOR = " vs. "
TEAM_SEPARATOR = " - "
# Domains whose name contains this word accept any sport label containing it.
FOOTBALL = "Football"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_separator(teams: Column | str) -> Column:
    """Replace every literal ``" vs. "`` by ``" - "``."""
    return F.replace(_col(teams), F.lit(VS_SEPARATOR), F.lit(TEAM_SEPARATOR))


def split_teams(teams: Column | str, normalize_vs: bool = True) -> tuple[Column, Column]:
    """Home and away names: the text before the first ``" - "`` and the rest.

    Without a separator the home name is the whole text and the away name is
    null; a null text gives two nulls.  Nothing is trimmed.  The separator is
    found as literal text, so no regular expression runs per row.
    """
    text = normalize_separator(teams) if normalize_vs else _col(teams)
    at = F.instr(text, TEAM_SEPARATOR)
    home = F.substring_index(text, TEAM_SEPARATOR, 1)
    away = F.when(at > 0, text.substr(at + len(TEAM_SEPARATOR), F.length(text)))
    return home, away


def sport_pattern(domain: Column | str) -> Column:
    """The text a sport label must contain to belong to a domain."""
    d = _col(domain)
    return F.when(d.contains(FOOTBALL), F.lit(FOOTBALL)).otherwise(d)


def sport_matches(sport: Column | str, domain: Column | str) -> Column:
    """Case-sensitive containment of the domain's pattern in the sport label."""
    return _col(sport).contains(sport_pattern(domain))


def lookup_key(comp: Column | str, date: Column | str, ht: Column | str, at: Column | str) -> Column:
    """``{comp}_{yyyy-MM-dd}_{ht}_vs_{at}``, unescaped; null when any part is null."""
    return F.concat(
        _col(comp), F.lit("_"), F.date_format(_col(date), "yyyy-MM-dd"), F.lit("_"),
        _col(ht), F.lit("_vs_"), _col(at),
    )


def concat_key(*cols: Column | str) -> Column:
    """Parts joined with no delimiter, as the older change check keys its rows."""
    return F.concat(*[_col(c) for c in cols])


def title_comp(token: Column | str) -> Column:
    """Competition in a four-token item's ``Competition:Teams`` text: before the first colon."""
    return F.substring_index(_col(token), ":", 1)


def title_teams(token: Column | str) -> Column:
    """Teams in a four-token item's ``Competition:Teams`` text: after the last colon, unstripped."""
    return F.substring_index(_col(token), ":", -1)
