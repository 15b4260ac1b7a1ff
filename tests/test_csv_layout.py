"""The CSV folder layout: aliases and snapshots read exactly, and snapshots exported in listing order."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from airtime.operators.ordering import number_rows
from airtime.plans.changes import detect_changes
from airtime.sources import csv_layout, schemas


def _put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _layout(root: str) -> None:
    # Invented names; one domain name has a space, one row a leading space and an empty target.
    _put(f"{root}/_config/channels.csv", "STG,TSDB\nch-1,Channel One\nch-1,Channel One HD\nch-2,Channel Two")
    _put(f"{root}/Ice Sport/comps.csv", "STG,TSDB\nCup,Ice Cup\n")
    _put(f"{root}/Ice Sport/teams.csv", "STG,TSDB\n Reds,Reds FC\nBlues,\n")
    _put(f"{root}/Ice Sport/logs/scraped_2026_01_01_df.csv",
         "date,time,sport,channel,comp,ht,at\n2026-01-03,7:00PM,Ice Sport,Channel One,Ice Cup, Reds FC,Blues FC\n"
         "2026-01-02,19:00,Ice Sport,Channel Two,,Greens,Golds")
    _put(f"{root}/Ice Sport/logs/scraped_2026_01_02_df.csv", "date,time,sport,channel,comp,ht,at\n")
    _put(f"{root}/Ice Sport/logs/scraped_2026_01_03_df.csv",
         "date,time,sport,channel,comp,ht,at\n2026-01-03,7:30PM,Ice Sport,Channel One,Ice Cup, Reds FC,Blues FC\n")


def test_aliases_keep_text_and_domain(spark, scratch_dir):
    _layout(scratch_dir)
    channels = sorted(tuple(r) for r in csv_layout.read_aliases(spark, scratch_dir, "channel").collect())
    assert channels == [("ch-1", "Channel One"), ("ch-1", "Channel One HD"), ("ch-2", "Channel Two")]
    teams = sorted((tuple(r) for r in csv_layout.read_aliases(spark, scratch_dir, "team").collect()), key=repr)
    assert teams == [("Ice Sport", " Reds", "Reds FC"), ("Ice Sport", "Blues", None)]


def test_snapshots_read_and_change_detection(spark, scratch_dir):
    _layout(scratch_dir)
    snaps = csv_layout.read_snapshots(spark, scratch_dir)
    assert snaps.count() == 3
    row = snaps.where(F.col("time") == "19:00").first()
    assert (row.domain, row.snapshot_date, row.comp, row.date) == ("Ice Sport", dt.date(2026, 1, 1), None, dt.date(2026, 1, 2))
    changes = detect_changes(snaps, dt.date(2026, 1, 3)).collect()
    # The Reds game stands on both days (a moved time is no change); the Greens game vanished.
    assert [(r.ht, r.change) for r in changes] == []
    changes = detect_changes(snaps, dt.date(2026, 1, 2)).collect()
    assert sorted((r.ht, r.change) for r in changes) == [(" Reds FC", "vanished"), ("Greens", "vanished")]


def test_export_of_every_domain_and_day(spark, scratch_dir, monkeypatch):
    # Made up: text that CSV has to quote, and more rows than one part file may hold.
    odd = [' "Reds", FC ', "back\\slash", 'line\nbreak "x"', "", None, "a,b", "Ünï"]
    day, later = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [("Ice Sport", day, i, dt.date(2026, 1, 3 + i % 2), "7:00PM", "Ice Sport", "One", odd[i % 7], f"h{i}", odd[i % 6] or "x")
            for i in range(25)]
    snaps = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    cells = spark.createDataFrame([(name, d) for name in ("Ice Sport", "Am. Ball & Co") for d in (day, later)],
                                  "domain string, snapshot_date date")
    monkeypatch.setattr(csv_layout, "ROWS_PER_FILE", 10)
    for _ in range(2):  # a rerun replaces the first exports
        counts = {(r.domain, r.snapshot_date): (r.file, r.listings)
                  for r in csv_layout.export_snapshots(snaps, scratch_dir, cells).collect()}
    assert counts["Ice Sport", day] == ("Ice Sport/logs/scraped_2026_01_01_df.csv", 25)
    assert sorted(n for _, n in counts.values()) == [0, 0, 0, 25]
    found = []
    for file, listings in counts.values():
        parts = sorted(name for name in os.listdir(os.path.join(scratch_dir, file)) if name.endswith(".csv"))
        assert len(parts) == (3 if listings else 1)
        for part in parts:
            with open(os.path.join(scratch_dir, file, part), encoding="utf-8", newline="") as lines:
                header, *data = csv.reader(lines)
            assert header == ["date", "time", "sport", "channel", "comp", "ht", "at"]
            found += data
    key = lambda row: (row[3], row[7] is None, row[7] or "", row[8])
    assert found == [[r[3].isoformat(), *r[4:7], r[7] or "", *r[8:]] for r in sorted(rows, key=key)]
    back = csv_layout.read_snapshots(spark, scratch_dir).drop("seq").collect()
    # The files tell "" from null; this reader takes both as null.
    expected = [(r[0], r[1], *(value or None for value in r[3:])) for r in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)


def test_number_rows_matches_a_plain_window(spark, sf_dir):
    snaps = spark.read.parquet(os.path.join(sf_dir, "snapshots.parquet")).repartition(5)
    got = number_rows(snaps).select("domain", "snapshot_date", "seq", "channel", "comp", "ht", "at", "row_no")
    w = Window.partitionBy("domain", "snapshot_date").orderBy(
        F.col("date").asc_nulls_last(), F.col("comp").asc_nulls_last(), F.col("ht").asc_nulls_last(),
        F.col("seq").asc_nulls_last(), F.col("channel").asc_nulls_last(), F.col("at").asc_nulls_last())
    plain = snaps.withColumn("row_no", F.row_number().over(w) - 1).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
