"""Jobs over stored event lookup responses: decoding, error codes, disagreements and reconciliation.

When several responses share a lookup key, the latest fetched one counts
(ties: the greatest body text).  Picking it is a grouped maximum that
combines map-side, so a key fetched many times never gathers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions import messages
from airtime.functions import responses as R
from airtime.functions.text import lookup_key
from airtime.plans import sqlparts
from airtime.plans.changes import DEFAULT_RUN_DATE, detect_changes
from airtime.plans.reconcile import DEFAULT_LOGGED_AT, RUN_ORDER, attached_pairs
from airtime.sources.schemas import CHANGE_COLUMNS, OUTCOME_COLUMNS
from airtime.sources.store import overwrite_days
from airtime.sources.tables import TableSet


def latest_responses(responses: DataFrame) -> DataFrame:
    latest = responses.groupBy("lookup_key").agg(F.max(F.struct("fetched_at", "body")).alias("r"))
    return latest.select("lookup_key", F.col("r.fetched_at").alias("fetched_at"), F.col("r.body").alias("body"))


def response_events(responses: DataFrame) -> DataFrame:
    """One row per element of each response's ``event`` array."""
    doc = R.parsed_body(responses)
    rows = responses.select("lookup_key", "fetched_at", F.posexplode(R.event_array(doc)).alias("pos", "e"))
    return rows.select("lookup_key", "fetched_at", F.col("pos").cast("int").alias("pos"),
                       R.element_id(F.col("e")).alias("id_event"), R.element_postponed(F.col("e")).alias("postponed"))


def lookup_errors(responses: DataFrame) -> DataFrame:
    doc = R.parsed_body(responses)
    bad_element = F.exists(R.event_array(doc), R.element_is_bad)
    code = F.coalesce(R.body_error(doc), F.when(bad_element, "K"))
    return responses.select("lookup_key", "fetched_at", code.alias("error_code"),
                            F.size(R.event_array(doc)).cast("int").alias("events"))


def postponement_disagreements(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    events = response_events(latest_responses(responses)).select(
        "lookup_key", "id_event", F.col("postponed").alias("response_postponed"))
    flags = catalog.select("id_event", F.col("postponed").alias("catalog_postponed"))
    pairs = events.join(flags, "id_event", "inner")
    pairs = pairs.where(~F.col("response_postponed").eqNullSafe(F.col("catalog_postponed")))
    return pairs.select("lookup_key", "id_event", "response_postponed", "catalog_postponed").distinct()


def _result(pos, id_event, postponed, code, kind: str):
    """One result row of a response: an event, an error, or no response at all."""
    return F.struct(pos.cast("int").alias("pos"), id_event.alias("id_event"), postponed.alias("postponed"),
                    code.alias("error_code"), F.lit(kind).alias("kind"))


def reconcile_from_responses(changes: DataFrame, responses: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Reconcile a change set using the latest stored lookup response of each listing."""
    keyed = changes.select(*CHANGE_COLUMNS).withColumn("__key", lookup_key("comp", "date", "ht", "at"))
    # Only bodies that answer one of the changes are worth a shuffle.
    answering = responses.join(keyed.select(F.col("__key").alias("lookup_key")).distinct(), "lookup_key", "left_semi")
    latest = latest_responses(answering).select(F.col("lookup_key").alias("__key"), "body")
    joined = keyed.join(latest, "__key", "left")
    doc = R.parsed_body(joined)
    null = F.lit(None).cast("string")
    items = R.items(doc)
    first_bad = F.array_min(F.transform(F.filter(items, lambda x: x["bad"]), lambda x: x["pos"]))
    element_rows = F.transform(
        F.filter(items, lambda x: first_bad.isNull() | (x["pos"] <= first_bad)),
        lambda x: F.when(x["bad"], _result(x["pos"], null, null, F.lit("K"), "error"))
        .otherwise(_result(x["pos"], x["id_event"], x["postponed"], null, "event")),
    )
    zero = F.lit(0)
    results = (
        F.when(F.col("body").isNull(), F.array(_result(zero, null, null, null, "not_found")))
        .when(R.body_error(doc).isNotNull(), F.array(_result(zero, null, null, R.body_error(doc), "error")))
        .otherwise(element_rows)
    )
    exploded = joined.select(*CHANGE_COLUMNS, F.explode(results).alias("r")).select(*CHANGE_COLUMNS, "r.*")
    candidate = (F.col("kind") == "event") & F.col("id_event").isNotNull() & ~F.col("postponed").eqNullSafe("yes")
    with_pairs = exploded.join(attached_pairs(broadcasts), ["id_event", "channel"], "left")
    order = [*RUN_ORDER, "pos"]
    spread = [F.when(~candidate, F.col(c)) for c in order]
    first = Window.partitionBy("id_event", "channel", candidate, *spread).orderBy(*order)
    ranked = with_pairs.withColumn("__rank", F.row_number().over(first))
    outcome = (
        F.when(F.col("kind") == "not_found", "not_found")
        .when(F.col("kind") == "error", "error")
        .when(F.col("postponed").eqNullSafe("yes"), "postponed")
        .when(F.col("__attached") | (F.col("__rank") > 1), "present")
        .otherwise("added")
    )
    return ranked.select(*OUTCOME_COLUMNS[:-1], outcome.alias("outcome"), "error_code")


def reconcile_from_stored_responses(tables: TableSet, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile_from_responses(detect_changes(tables.snapshots, run_date), tables.responses, tables.broadcasts)


def lookup_audit_log(outcomes: DataFrame, logged_at: dt.datetime = DEFAULT_LOGGED_AT) -> DataFrame:
    """Audit rows of a run over stored responses: pairs added, matches postponed, and lookups that failed, with their code."""
    failed = F.col("outcome").isin("error", "not_found")
    code = F.when(failed, F.coalesce("error_code", F.lit("T")))
    message = (F.when(failed, messages.not_found_message(code=code))
               .when(F.col("outcome") == "postponed", messages.postponed_message())
               .otherwise(messages.added_message()))
    return outcomes.where(F.col("outcome") != "present").select(
        F.when(failed, "error").otherwise(F.col("outcome")).alias("kind"), code.alias("code"),
        messages.logged(logged_at).alias("logged"), message.alias("message"))


def write_lookup_audit_log(rows: DataFrame, store: str, run_date: dt.date) -> None:
    """Add the run's rows to ``added_log`` and ``error_log`` below ``store``; a rerun replaces its own rows only."""
    for kind in ("added", "error"):
        log = rows.where(F.col("kind") == kind).select("logged", "message", F.lit(run_date).alias("run_date"))
        overwrite_days(log, f"{store}/{kind}_log", "run_date", [run_date], [F.col("message")])


# Every JSON function below reads ``jb``: the body when it is valid JSON, else the JSON literal null.
_SAFE = "CASE WHEN json_valid({b}) THEN {b} ELSE 'null' END"

_ELEMENTS = """
    SELECT r.*, i AS pos, json_extract(r.jb, '$.event[' || i || ']') AS e
    FROM (SELECT *, """ + _SAFE.format(b="body") + """ AS jb FROM {src}) r,
         range(CASE WHEN json_type(r.jb) = 'OBJECT' AND json_type(r.jb, '$.event') = 'ARRAY'
                    THEN CAST(json_array_length(r.jb, '$.event') AS BIGINT) ELSE 0 END) t(i)
"""

RESPONSE_EVENTS_SQL = "WITH el AS (" + _ELEMENTS.format(src="responses") + """)
SELECT lookup_key, fetched_at, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.idEvent') AS id_event,
       json_extract_string(e, '$.strPostponed') AS postponed
FROM el
"""

_BAD = """(json_extract({e}, '$.strPostponed') IS NULL
           OR (json_extract({e}, '$.idEvent') IS NULL
               AND json_extract_string({e}, '$.strPostponed') IS DISTINCT FROM 'yes'))"""

LOOKUP_ERRORS_SQL = """
SELECT lookup_key, fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'J'
            WHEN json_type(jb) <> 'OBJECT' OR json_type(jb, '$.event') IS NULL THEN 'K'
            WHEN json_type(jb, '$.event') <> 'ARRAY' THEN 'T'
            WHEN EXISTS (SELECT 1 FROM range(CAST(json_array_length(jb, '$.event') AS BIGINT)) t(i)
                         WHERE """ + _BAD.format(e="json_extract(jb, '$.event[' || i || ']')") + """) THEN 'K'
       END AS error_code,
       CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.event') = 'ARRAY'
            THEN CAST(json_array_length(jb, '$.event') AS INTEGER) END AS events
FROM (SELECT *, """ + _SAFE.format(b="body") + """ AS jb FROM responses)
"""

_LATEST = """
latest AS (SELECT lookup_key, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, body DESC) AS rn FROM responses)
    WHERE rn = 1)"""

POSTPONEMENT_DISAGREEMENTS_SQL = "WITH" + _LATEST + ", el AS (" + _ELEMENTS.format(src="latest") + """)
SELECT DISTINCT el.lookup_key, json_extract_string(e, '$.idEvent') AS id_event,
       json_extract_string(e, '$.strPostponed') AS response_postponed, c.postponed AS catalog_postponed
FROM el JOIN event_catalog c ON c.id_event = json_extract_string(e, '$.idEvent')
WHERE json_extract_string(e, '$.strPostponed') IS DISTINCT FROM c.postponed
"""

RECONCILE_FROM_RESPONSES_SQL = "WITH" + sqlparts.changes_cte(DEFAULT_RUN_DATE.isoformat()) + "," + _LATEST + """,
keyed AS (SELECT c.*, l.body FROM changes c LEFT JOIN latest l
          ON l.lookup_key = c.comp || '_' || strftime(c.date, '%Y-%m-%d') || '_' || c.ht || '_vs_' || c."at"),
whole AS (
    SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date, change, body,
           0 AS pos, NULL AS id_event, NULL AS postponed,
           CASE WHEN body IS NULL THEN NULL
                WHEN NOT json_valid(body) THEN 'J'
                WHEN json_type(jb) <> 'OBJECT' OR json_type(jb, '$.event') IS NULL THEN 'K'
                ELSE 'T' END AS error_code,
           CASE WHEN body IS NULL THEN 'not_found' ELSE 'error' END AS kind
    FROM (SELECT *, """ + _SAFE.format(b="body") + """ AS jb FROM keyed)
    WHERE body IS NULL OR json_type(jb) <> 'OBJECT' OR coalesce(json_type(jb, '$.event'), 'NULL') <> 'ARRAY'),
el AS (""" + _ELEMENTS.format(src="keyed") + """),
flagged AS (SELECT *, """ + _BAD.format(e="e") + """ AS bad FROM el),
firsts AS (SELECT *, min(CASE WHEN bad THEN pos END) OVER (PARTITION BY domain, date, channel, comp, ht, "at") AS first_bad
           FROM flagged),
items AS (
    SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date, change, body, pos,
           CASE WHEN bad THEN NULL ELSE json_extract_string(e, '$.idEvent') END AS id_event,
           CASE WHEN bad THEN NULL ELSE json_extract_string(e, '$.strPostponed') END AS postponed,
           CASE WHEN bad THEN 'K' END AS error_code, CASE WHEN bad THEN 'error' ELSE 'event' END AS kind
    FROM firsts WHERE first_bad IS NULL OR pos <= first_bad),
rows AS (SELECT * FROM whole UNION ALL BY NAME SELECT * FROM items),
ranked AS (
    SELECT r.*,
           (kind = 'event' AND id_event IS NOT NULL AND postponed IS DISTINCT FROM 'yes') AS candidate,
           EXISTS (SELECT 1 FROM broadcasts b WHERE b.id_event = r.id_event AND b.channel = r.channel) AS attached
    FROM rows r),
numbered AS (
    SELECT *, CASE WHEN candidate THEN row_number() OVER (
               PARTITION BY candidate, id_event, channel
               ORDER BY domain, date, comp, ht, "at", snapshot_date, seq, pos) END AS pair_rank
    FROM ranked)
SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date, change, id_event,
       CASE WHEN kind = 'not_found' THEN 'not_found' WHEN kind = 'error' THEN 'error'
            WHEN postponed IS NOT DISTINCT FROM 'yes' THEN 'postponed'
            WHEN attached OR pair_rank > 1 THEN 'present' ELSE 'added' END AS outcome,
       error_code
FROM numbered
"""

LOOKUP_AUDIT_LOG_SQL = """
SELECT CASE WHEN outcome IN ('error', 'not_found') THEN 'error' ELSE outcome END AS kind,
       CASE WHEN outcome = 'not_found' THEN 'T' ELSE error_code END AS code, '2026-02-28 06:00:00' AS logged,
       CASE outcome WHEN 'added' THEN '*** ' || ht || ' vs ' || "at" || ' on ' || channel || ' added.'
                    WHEN 'postponed' THEN '*** ' || ht || ' vs ' || "at" || ' is postponed. ***'
                    ELSE '*** ' || ht || ' vs ' || "at" || ' on ' || channel || ' cannot be found. Error Code: '
                         || coalesce(error_code, 'T') || ' ***' END AS message
FROM (""" + RECONCILE_FROM_RESPONSES_SQL + """) WHERE outcome <> 'present'
"""
