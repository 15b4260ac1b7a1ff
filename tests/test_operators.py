"""Operators on small invented tables, including odd rows: nulls, repeats, chains and shared names."""

from __future__ import annotations

from pyspark.sql import Row

from airtime.operators.components import connected_components
from airtime.operators.dedupe import keep_first, keep_singletons, repeated_rows
from airtime.functions.dates import listing_date, valid_time
from airtime.functions.text import split_teams


def test_components_follow_chains_per_scope(spark):
    edges = spark.createDataFrame([
        Row(domain="A", a="x", b="y"), Row(domain="A", a="z", b="y"), Row(domain="A", a="q", b="q"),
        Row(domain="A", a="w", b="v"), Row(domain="A", a="v", b="u"), Row(domain="A", a="u", b="t"),
        Row(domain="B", a="x", b="m"), Row(domain="B", a="x", b="m"),
    ])
    got = {(r.domain, r.name): (r.component, r.size) for r in connected_components(edges, ["domain"]).collect()}
    assert got == {
        ("A", "x"): ("x", 3), ("A", "y"): ("x", 3), ("A", "z"): ("x", 3), ("A", "q"): ("q", 1),
        ("A", "t"): ("t", 4), ("A", "u"): ("t", 4), ("A", "v"): ("t", 4), ("A", "w"): ("t", 4),
        ("B", "m"): ("m", 2), ("B", "x"): ("m", 2),
    }


def test_keep_first_is_ordered_and_null_safe(spark):
    df = spark.createDataFrame([
        Row(k=None, d=2, s=1, v="late"), Row(k=None, d=1, s=9, v="first"), Row(k="a", d=1, s=2, v="b"),
        Row(k="a", d=1, s=1, v="a"),
    ], "k string, d int, s int, v string")
    got = sorted((r.k or "", r.v) for r in keep_first(df, ["k"], ["d", "s"]).collect())
    assert got == [("", "first"), ("a", "a")]
    again = keep_first(keep_first(df, ["k"], ["d", "s"]), ["k"], ["d", "s"])
    assert sorted((r.k or "", r.v) for r in again.collect()) == got


def test_keep_singletons_counts_identical_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, 2), (None, 3), (None, None)], "k string, v int")
    assert sorted((r.k, r.v) for r in keep_singletons(df, ["k"]).collect()) == [("b", 1)]
    assert sorted(tuple(r) for r in repeated_rows(df).collect()) == [("a", 1, 2)]


def test_split_teams_keeps_text_as_written(spark):
    df = spark.createDataFrame([("A - B - C",), ("A vs. B",), ("Solo",), (None,), (" A -  B",), ("A vs. B - C",)], "t string")
    ht, at = split_teams("t")
    got = [tuple(r) for r in df.select(ht, at).collect()]
    assert got == [("A", "B - C"), ("A", "B"), ("Solo", None), (None, None), (" A", " B"), ("A", "B - C")]
    ht, at = split_teams("t", normalize_vs=False)
    assert df.select(ht, at).collect()[1] == ("A vs. B", None)


def test_dates_and_times_parse_strictly(spark):
    texts = ["2 March", "2 Mar", "31 Apr", "29 Feb", "02 March", "2 march", " 2 March", "2 March\n", "TBC", "2 Sept"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(listing_date("t", 2026)).collect()]
    assert [d.isoformat() if d else None for d in got] == [
        "2026-03-02", "2026-03-02", None, None, "2026-03-02", None, None, None, None, None]
    times = ["7:00PM", "12:59AM", "0:00", "00:45", "23:59", "24:00", "13:00PM", "7:00pm", "TBA", "7:00PM "]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] for r in df.select(valid_time("t")).collect()] == [
        True, True, True, True, True, False, False, False, False, False]


def test_resolve_alias_same_result_with_or_without_broadcast(spark):
    from airtime.operators.joins import resolve_alias

    rows = spark.createDataFrame([("d1", "x"), ("d1", "x"), ("d1", "y"), ("d2", "x"), ("d1", None)], "domain string, name string")
    aliases = spark.createDataFrame(
        [("d1", "x", "X1"), ("d1", "x", "X2"), ("d1", "x", "X1"), ("d2", "x", None), ("d3", "y", "Y")],
        "domain string, source string, target string")
    small = resolve_alias(rows, aliases, "name", scope="domain", bound_rows=5)
    large = resolve_alias(rows, aliases, "name", scope="domain", bound_rows=10**12)
    expected = [("d1", None), ("d1", None), ("d1", "X1"), ("d1", "X1"), ("d1", "X2"), ("d1", "X2"), ("d2", None)]
    for df in (small, large):
        assert sorted(((r.domain, r.name) for r in df.collect()), key=repr) == sorted(expected, key=repr)
