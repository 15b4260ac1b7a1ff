"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame,
using the default parameters of the underlying plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.plans import (
    aliases, catalog, changes, daily, history, legacy, normalize, pages, raw, reconcile, responses, runs, store,
    suggestions, versions,
)
from airtime.session import checkpoint_root, work_dir
from airtime.sources.tables import TableSet
from airtime.streaming import outcomes as outcome_runs


def _tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


# Normalisation and change detection.
def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Daily snapshots: raw listings routed to sport domains, names resolved, one row per listing key; stored with the quarantined rows."""
    return store.run_normalize_days(_tables(spark, root), work_dir(spark, "normalize_listings"))


def hidden_series_games(spark: SparkSession, root: str) -> DataFrame:
    """Later games of a series that keep-first hides behind an earlier game of the same teams on the same channel."""
    return normalize.hidden_series_games(_tables(spark, root))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming listings seen exactly once over the last three snapshot days, marked new or vanished."""
    return changes.detect_changes(_tables(spark, root).snapshots)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of the three days ending on the run date (strict mode fails on a missing day)."""
    return changes.snapshot_history(_tables(spark, root).snapshots, changes.DEFAULT_HISTORY_DATE)


def backfill_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change sets for every run date of the stored history, computed in one job."""
    return changes.backfill_changes(_tables(spark, root).snapshots)


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """New and vanished listing counts per domain and run date."""
    return changes.change_counts(changes.backfill_changes(_tables(spark, root).snapshots), "domain")


def channel_churn(spark: SparkSession, root: str) -> DataFrame:
    """New and vanished listing counts per canonical channel and run date."""
    return changes.change_counts(changes.backfill_changes(_tables(spark, root).snapshots), "channel")


def idle_domains(spark: SparkSession, root: str) -> DataFrame:
    """Configured domains with nothing to reconcile on the run date."""
    t = _tables(spark, root)
    return changes.idle_domains(t.comp_aliases, changes.detect_changes(t.snapshots))


# Reconciliation.
def reconcile_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per changed listing and catalog event; the run's added pairs and audit rows are stored."""
    return runs.run_reconcile(_tables(spark, root), work_dir(spark, "reconcile_broadcasts"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Added, present, postponed and not-found counts per domain for a reconcile run."""
    return reconcile.run_summary(reconcile.reconcile_broadcasts(_tables(spark, root)))


def added_messages(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for the broadcasts a reconcile run adds, as appended to the added log."""
    folder = work_dir(spark, "added_messages")
    runs.run_reconcile(_tables(spark, root), folder)
    return runs.stored_messages(spark, folder, "added_log")


def error_messages(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for changed listings whose event was not found, as appended to the error log."""
    folder = work_dir(spark, "error_messages")
    runs.run_reconcile(_tables(spark, root), folder)
    return runs.stored_messages(spark, folder, "error_log")


def broadcasts_after_apply(spark: SparkSession, root: str) -> DataFrame:
    """The broadcasts table with the run's added pairs appended."""
    t = _tables(spark, root)
    return reconcile.broadcasts_after_apply(t.broadcasts, reconcile.reconcile_broadcasts(t))


def postponed_matches(spark: SparkSession, root: str) -> DataFrame:
    """Changed listings whose catalog event is postponed, so nothing is attached."""
    return reconcile.postponed_matches(reconcile.reconcile_broadcasts(_tables(spark, root)))


def catalog_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Catalog events one day off for changed listings the catalog could not match."""
    t = _tables(spark, root)
    return reconcile.catalog_near_misses(reconcile.reconcile_broadcasts(t), t.event_catalog)


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """The event service lookup key of each changed listing."""
    return reconcile.lookup_keys(changes.detect_changes(_tables(spark, root).snapshots))


# Snapshot history reports.
def snapshot_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct listings and repeated rows per domain and snapshot day."""
    return history.snapshot_day_counts(_tables(spark, root).snapshots)


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days in the stored period on which a configured domain has no snapshot rows."""
    t = _tables(spark, root)
    return history.missing_snapshot_days(t.snapshots, t.comp_aliases)


def duplicate_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows stored more than once, with their number of copies."""
    return history.duplicate_snapshot_rows(_tables(spark, root).snapshots)


def listing_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last day each listing was seen, days seen, and how far ahead it first appeared."""
    return history.listing_lifetimes(_tables(spark, root).snapshots)


def lead_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many listings first appeared a given number of days before their match, per domain."""
    return history.lead_time_histogram(_tables(spark, root).snapshots)


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile lead days per domain, from a quantile sketch."""
    return history.approx_lead_time_quantiles(_tables(spark, root).snapshots)


def flapping_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that disappear from a guide and come back, with their number of gap days."""
    return history.flapping_listings(_tables(spark, root).snapshots)


def kickoff_time_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose kick-off time changed between consecutive snapshot days."""
    return history.kickoff_time_changes(_tables(spark, root).snapshots)


def channel_schedule_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Guide slots where one channel lists two different matches at the same date and time."""
    return history.channel_schedule_clashes(_tables(spark, root).snapshots)


def match_day_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matches, channels and listings per domain and match date."""
    return history.match_day_load(_tables(spark, root).snapshots)


def team_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each team's upcoming televised matches as of its domain's latest snapshot, with their channels."""
    return history.team_schedule(_tables(spark, root).snapshots)


def approx_distinct_teams_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct teams each channel has shown."""
    return raw.approx_distinct_teams_per_channel(_tables(spark, root).snapshots)


# Catalog and broadcast reports.
def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Events whose match day moved between two loads of the catalog, with the near misses this explains."""
    return catalog.catalog_drift(_tables(spark, root).catalog_loads, _tables(spark, root).event_catalog,
                                 catalog_near_misses(spark, root))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each domain's current upcoming listings whose match is in the event catalog."""
    t = _tables(spark, root)
    return catalog.catalog_coverage(t.snapshots, t.event_catalog)


def channels_per_event(spark: SparkSession, root: str) -> DataFrame:
    """For each listed catalog event, channels listing it against channels attached to it."""
    t = _tables(spark, root)
    return catalog.channels_per_event(t.snapshots, t.event_catalog, t.broadcasts)


def top_channels_by_events(spark: SparkSession, root: str) -> DataFrame:
    """The five channels carrying the most distinct catalog events, per domain."""
    t = _tables(spark, root)
    return catalog.top_channels_by_events(t.snapshots, t.event_catalog)


def missing_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Event and channel pairs seen in listings but never attached as broadcasts."""
    t = _tables(spark, root)
    return catalog.missing_broadcasts(t.snapshots, t.event_catalog, t.broadcasts)


def orphan_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast pairs pointing at unknown events or at channel names no alias produces."""
    t = _tables(spark, root)
    return catalog.orphan_broadcasts(t.broadcasts, t.event_catalog, t.channel_aliases)


def duplicate_catalog_events(spark: SparkSession, root: str) -> DataFrame:
    """Matches entered in the catalog under more than one event id."""
    return catalog.duplicate_catalog_events(_tables(spark, root).event_catalog)


# Alias reports.
def alias_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The three alias tables as one table of distinct rows."""
    return aliases.alias_catalog(_tables(spark, root))


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Alias sources that map to several canonical names."""
    return aliases.alias_conflicts(_tables(spark, root))


def channel_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How each channel slug seen in raw listings resolves: none, one or several channels."""
    return aliases.channel_fanout(_tables(spark, root))


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Channel and team names of routed listings that no alias resolves, with the listings they block."""
    return aliases.unresolved_names(_tables(spark, root))


def team_alias_components(spark: SparkSession, root: str) -> DataFrame:
    """Team names connected by aliases, directly or through chains, per domain."""
    return aliases.team_alias_components(_tables(spark, root))


def channel_alias_components(spark: SparkSession, root: str) -> DataFrame:
    """Channel slugs and names connected by aliases, directly or through chains."""
    return aliases.channel_alias_components(_tables(spark, root))


# Raw listing jobs and checks.
def raw_listings_for_day(spark: SparkSession, root: str) -> DataFrame:
    """One day of raw listings; fails when the day was never extracted."""
    return raw.raw_listings_for_day(_tables(spark, root).raw_listings)


def split_teams(spark: SparkSession, root: str) -> DataFrame:
    """Home and away names split from each raw listing's teams text."""
    return raw.split_teams_report(_tables(spark, root).raw_listings)


def routed_listings(spark: SparkSession, root: str) -> DataFrame:
    """The sport domains each raw listing is routed to."""
    return raw.routed_listings(_tables(spark, root))


def cross_domain_listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings routed to more than one domain."""
    return raw.cross_domain_listings(_tables(spark, root))


def unrouted_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Printed competitions on sport listings that no fitting domain accepts."""
    return raw.unrouted_competitions(_tables(spark, root))


def raw_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings no normalisation can use, with the first failing check, as stored in the quarantine."""
    return store.store_quarantine(_tables(spark, root).raw_listings, work_dir(spark, "quarantine"))


def late_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Channel-day batches of raw listings loaded after their snapshot day."""
    return raw.late_raw_batches(_tables(spark, root).raw_listings)


def approx_heavy_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel slugs carrying at least one percent of raw listing rows, with their share."""
    return raw.approx_heavy_channels(_tables(spark, root).raw_listings)


def approx_distinct_listings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct raw listings per snapshot day."""
    return raw.approx_distinct_listings_per_day(_tables(spark, root).raw_listings)


def normalisation_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per raw snapshot day, how many listings survive each normalisation stage."""
    return raw.normalisation_yield(_tables(spark, root))


# Stored lookup responses.
def response_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored lookup responses decoded into one row per returned event."""
    return responses.response_events(_tables(spark, root).responses)


def lookup_errors(spark: SparkSession, root: str) -> DataFrame:
    """The reconciler's error code for each stored lookup response."""
    return responses.lookup_errors(_tables(spark, root).responses)


def postponement_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Events whose postponed flag in the latest response differs from the catalog."""
    t = _tables(spark, root)
    return responses.postponement_disagreements(t.responses, t.event_catalog)


def reconcile_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation of changed listings against stored lookup responses, with error codes."""
    return responses.reconcile_from_stored_responses(_tables(spark, root))


def lookup_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of reconciling against stored responses (added, postponed, failed with its code), also written to a log folder."""
    checkpoint_root(spark)
    rows = responses.lookup_audit_log(reconcile_from_responses(spark, root)).checkpoint()
    responses.write_lookup_audit_log(rows, work_dir(spark, "lookup-audit"), changes.DEFAULT_RUN_DATE)
    return rows


# Guide pages.
def guide_items(spark: SparkSession, root: str) -> DataFrame:
    """Elements after each guide page's date separators, with tokens, section date and cut flag."""
    return pages.guide_items_of_all_pages(_tables(spark, root))


def page_extraction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per guide page: elements, cut items, short items and extracted listings."""
    return pages.page_extraction_stats(_tables(spark, root).guide_pages)


def pending_pages(spark: SparkSession, root: str) -> DataFrame:
    """Guide pages the next extraction must read, one copy per page."""
    return pages.pending_pages(_tables(spark, root))


def unconfigured_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched guide pages of channels with no alias entry."""
    return pages.unconfigured_pages(_tables(spark, root))


def repeated_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Guide pages fetched more than once, and which copy extraction uses."""
    return pages.repeated_page_fetches(_tables(spark, root).guide_pages)


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    """Guide pages fetched on a later day than the snapshot day they belong to."""
    return pages.late_pages(_tables(spark, root).guide_pages)


def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows extracted from guide pages of days not yet extracted, as stored for later runs."""
    return pages.store_extracted_listings(_tables(spark, root), work_dir(spark, "extract_listings"))


# The older single-sport change check.
def legacy_changes(spark: SparkSession, root: str) -> DataFrame:
    """The older single-sport change check, saved as its own table: strict joins, singletons on a concatenated key."""
    return legacy.run_legacy_changes(_tables(spark, root), work_dir(spark, "legacy_changes"))


def legacy_summary(spark: SparkSession, root: str) -> DataFrame:
    """The older check's submission counters."""
    return legacy.legacy_summary(_tables(spark, root))


def merged_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot history with every raw listing day replaced in place by its normalised rows."""
    t, path = _tables(spark, root), work_dir(spark, "merged_snapshot_store")
    store.load_snapshot_store(t.snapshots, path)
    return store.upsert_snapshot_days(t, path)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for its default day, against a fresh store below the checkpoint root."""
    return daily.run_daily_refresh(_tables(spark, root), work_dir(spark, "daily_refresh"))


def listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Listings of the snapshot history with the periods over which they stood unchanged, written as a table."""
    return versions.write_listing_versions(_tables(spark, root).snapshots, work_dir(spark, "listing_versions"))


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names for unresolved team names, from catalog events that fit the rest of the listing."""
    return suggestions.alias_suggestions(_tables(spark, root))


def competition_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Domains and competitions for printed competition names no domain accepts, from the events of the teams listed."""
    return suggestions.competition_suggestions(_tables(spark, root))


def reextraction_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw listings against a new extraction of their guide pages, per day and channel."""
    return pages.reextraction_check(_tables(spark, root))


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV exports of every normalised day, one for each domain, with the rows read back from them."""
    return store.export_normalized_days(_tables(spark, root), work_dir(spark, "snapshot_files"))


def catch_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs for every guide day not yet processed, each building on what earlier runs stored."""
    return daily.run_catch_up(_tables(spark, root), work_dir(spark, "catch_up"))


def stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Run dates reconciled in order, each run's broadcasts stored before the next, in a fresh store."""
    return outcome_runs.run_reconcile_days(_tables(spark, root), work_dir(spark, "stream_outcomes"),
                                           reconcile.STREAM_FIRST_RUN, reconcile.STREAM_LAST_RUN)


# Maintenance reports.
def alias_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per alias row, how many raw listings carry its source name; zero marks dead entries."""
    return aliases.alias_usage(_tables(spark, root))


def broadcast_backlog_age(spark: SparkSession, root: str) -> DataFrame:
    """Missing broadcast pairs whose match is still ahead, with days waited and days left."""
    t = _tables(spark, root)
    return catalog.broadcast_backlog_age(t.snapshots, t.event_catalog, t.broadcasts)
