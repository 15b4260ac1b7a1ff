"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

Each reference query is a top-level constant beside the job it states; these
helpers only spell out expressions several of them need.
"""

from airtime.functions.dates import MONTH_ABBREVIATIONS, MONTHS

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"
_ABBR_LIST = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"


def date_expr(text: str, year: int) -> str:
    """SQL for the match date of a ``d MMMM``/``d MMM`` text in ``year``."""
    month = (
        f"coalesce(nullif(list_position({_MONTH_LIST}, regexp_extract({text}, ' (.*)$', 1)), 0), "
        f"nullif(list_position({_ABBR_LIST}, regexp_extract({text}, ' (.*)$', 1)), 0))"
    )
    return (
        f"CASE WHEN regexp_full_match({text}, '([0-9]{{1,2}}) ([A-Z][a-z]+)') AND {month} IS NOT NULL "
        f"THEN try_cast(printf('%04d-%02d-%02d', {year}, {month}, "
        f"cast(regexp_extract({text}, '^([0-9]+)', 1) AS INTEGER)) AS DATE) END"
    )


def time_ok_expr(text: str) -> str:
    return (
        f"(regexp_full_match({text}, '(0?[1-9]|1[0-2]):[0-5][0-9](AM|PM)') "
        f"OR regexp_full_match({text}, '([01]?[0-9]|2[0-3]):[0-5][0-9]'))"
    )


def sport_ok_expr(sport: str, domain: str) -> str:
    return f"contains({sport}, CASE WHEN contains({domain}, 'Football') THEN 'Football' ELSE {domain} END)"


def home_expr(teams: str, normalize_vs: bool = True) -> str:
    t = f"replace({teams}, ' vs. ', ' - ')" if normalize_vs else teams
    return f"CASE WHEN strpos({t}, ' - ') > 0 THEN substr({t}, 1, strpos({t}, ' - ') - 1) ELSE {t} END"


def away_expr(teams: str, normalize_vs: bool = True) -> str:
    t = f"replace({teams}, ' vs. ', ' - ')" if normalize_vs else teams
    return f"CASE WHEN strpos({t}, ' - ') > 0 THEN substr({t}, strpos({t}, ' - ') + 3) END"


def resolved_cte(year: int = 2026, raw: str = "raw_listings") -> str:
    """CTEs ``routed`` and ``resolved``: normalisation before its keep-one step."""
    return f"""
routed AS (
    SELECT r.snapshot_date, r.seq, r.date AS date_text, r.time, r.sport, r.teams, r.channel AS slug,
           ca.domain, ca.target AS comp
    FROM {raw} r
    JOIN (SELECT DISTINCT domain, source, target FROM comp_aliases
          WHERE domain IS NOT NULL AND source IS NOT NULL) ca ON r.comp = ca.source
    WHERE {sport_ok_expr('r.sport', 'ca.domain')}
),
parsed AS (
    SELECT *, {date_expr('date_text', year)} AS date,
           {home_expr('teams')} AS ht_text, {away_expr('teams')} AS at_text
    FROM routed
    WHERE {time_ok_expr('time')}
),
resolved AS (
    SELECT p.domain, p.snapshot_date, p.seq, p.date, p.time, p.sport,
           ch.target AS channel, p.comp, h.target AS ht, a.target AS "at"
    FROM parsed p
    JOIN (SELECT DISTINCT source, target FROM channel_aliases WHERE target IS NOT NULL) ch ON p.slug = ch.source
    JOIN (SELECT DISTINCT domain, source, target FROM team_aliases WHERE target IS NOT NULL) h
         ON p.domain = h.domain AND p.ht_text = h.source
    JOIN (SELECT DISTINCT domain, source, target FROM team_aliases WHERE target IS NOT NULL) a
         ON p.domain = a.domain AND p.at_text = a.source
    WHERE p.date IS NOT NULL AND p.sport IS NOT NULL
)"""


def normalized_cte(year: int = 2026, raw: str = "raw_listings") -> str:
    """CTE ``normalized``: one row per listing key and snapshot day."""
    return resolved_cte(year, raw) + """,
normalized AS (
    SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at"
    FROM (SELECT *, row_number() OVER (PARTITION BY domain, snapshot_date, channel, comp, ht, "at"
                                       ORDER BY date, seq) AS rn
          FROM resolved)
    WHERE rn = 1
)"""


def changes_cte(run_date: str, source: str = "snapshots") -> str:
    """CTE ``changes``: the change set for one run date over ``source``."""
    return f"""
changes AS (
    SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at",
           DATE '{run_date}' AS run_date,
           CASE WHEN snapshot_date = DATE '{run_date}' THEN 'new' ELSE 'vanished' END AS change
    FROM (SELECT *, count(*) OVER (PARTITION BY domain, date, channel, comp, ht, "at") AS n
          FROM {source}
          WHERE snapshot_date BETWEEN DATE '{run_date}' - INTERVAL 2 DAY AND DATE '{run_date}'
            AND date >= DATE '{run_date}')
    WHERE n = 1
)"""


def outcomes_cte(changes: str = "changes", broadcasts: str = "broadcasts") -> str:
    """CTE ``outcomes``: reconcile ``changes`` against the catalog and ``broadcasts``."""
    return f"""
matched AS (
    SELECT c.*, e.id_event, e.postponed
    FROM {changes} c LEFT JOIN event_catalog e
      ON c.comp = e.comp AND c.date = e.date AND c.ht = e.ht AND c."at" = e."at"
),
ranked AS (
    SELECT m.*,
           row_number() OVER (PARTITION BY id_event, channel
                              ORDER BY domain, date, comp, ht, "at", snapshot_date, seq) AS pair_rank,
           EXISTS (SELECT 1 FROM {broadcasts} b WHERE b.id_event = m.id_event AND b.channel = m.channel) AS attached
    FROM matched m
),
outcomes AS (
    SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date, change, id_event,
           CASE WHEN id_event IS NULL THEN 'not_found'
                WHEN postponed IS NOT DISTINCT FROM 'yes' THEN 'postponed'
                WHEN attached OR pair_rank > 1 THEN 'present'
                ELSE 'added' END AS outcome
    FROM ranked
)"""
