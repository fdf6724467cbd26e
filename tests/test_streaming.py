"""Streaming jobs across several micro-batches and restarts equal the batch jobs.

The landing folders are built by the tests: a raw table split into files that
arrive in two rounds, rows shuffled so one document's versions straddle files.
"""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from macrolens.operators.countries import stg_country_mapping
from macrolens.operators.marts import project_rollup
from macrolens.operators.staging import stage_cpi, stage_projects, stage_unemployment
from macrolens.sources.raw import read_raw
from macrolens.streaming import change_feed, landing, rollup


def split_table(src: str, dest: str, parts: int, seed: int = 3) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` shuffled files."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _arrive(paths, landing_dir):
    for p in paths:
        os.replace(p, os.path.join(landing_dir, os.path.basename(p)))


@pytest.fixture()
def folders(scratch):
    staging_dir, landing_dir = f"{scratch}/staging", f"{scratch}/landing"
    os.makedirs(landing_dir)
    return scratch, staging_dir, landing_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_syncs(src, dest, parts):
    """Shuffled files that arrive sync by sync, ``parts`` for each."""
    table = pq.read_table(src)
    days = [t.date() for t in table["_airbyte_extracted_at"].to_pylist()]
    paths = []
    for day in sorted(set(days)):
        rows = [i for i, d in enumerate(days) if d == day]
        random.Random(5).shuffle(rows)
        os.makedirs(f"{dest}/{day}", exist_ok=True)
        for part in range(min(parts, len(rows))):
            paths.append(f"{dest}/{day}/{day}-{part}.parquet")
            pq.write_table(table.take(rows[part::parts]), paths[-1])
    return paths


def _numbered_by_hand(spark, source):
    rows = [tuple(r) for r in read_raw(spark, source, "project_documents").select(
        *change_feed.ORDER).collect()]
    rows.sort(key=lambda r: (*r[:4], r[4] is not None, r[4] or ""))
    return [(i, *r) for i, r in enumerate(rows, 1)]


def test_numbered_batch_replay_repeats_its_numbers(spark, sf001, scratch):
    changes = read_raw(spark, sf001, "project_documents")
    early = changes.where("_airbyte_extracted_at < timestamp_ntz'2026-03-09 00:00:00'")
    number = change_feed.number_batch_into(f"{scratch}/out")
    number(early, 0)
    for _ in range(2):
        number(changes.exceptAll(early), 1)
    number(changes.limit(0), 2)
    got = change_feed.read_changes(spark, f"{scratch}/out").select("position", *change_feed.ORDER)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _numbered_by_hand(spark, sf001)


def _alerts_by_hand(spark, source):
    first, newest = {}, dt.datetime.min
    mapping = stg_country_mapping(read_raw(spark, source, "country_crosswalk"))
    for feed, stage in (("cpi_indice", stage_cpi), ("desempleo", stage_unemployment)):
        raw = read_raw(spark, source, feed)
        newest = max([newest, *[r[0] for r in raw.select("_airbyte_extracted_at").collect()]])
        for code, year, at in stage(raw, mapping, strict=False).select(
                "country_code", "year", "loaded_at").collect():
            if code is not None:
                times = first.setdefault((code.strip().upper(), year.strip().upper()), {})
                times[feed] = min(at, times.get(feed, at))
    want = set()
    for key, times in first.items():
        present = min(times, key=times.get)
        deadline = times[present] + dt.timedelta(days=8)
        other = [t for f, t in times.items() if f != present]
        if (other[0] > deadline) if other else deadline <= newest:
            want.add((*key, present, times[present], deadline))
    return want
