"""Streaming jobs fed in many micro-batches and restarted half-way; drained results equal batch SQL."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from quakeframe.plans import revisions
from tests.compare import assert_same


def _split_deliveries(src: str, dest, key: str, parts: int = 6):
    """Write the table as several delivery files, in order of ``key`` (the arrival order)."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    step = (n + parts - 1) // parts
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _two_phase(tmp_path, sf01, table_name, key, run):
    """Drain the first half of the files, then restart and drain the rest; return the final result."""
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    files = _split_deliveries(f"{sf01}/{table_name}.parquet", staging, key)
    for f in files[:3]:
        f.rename(source / f.name)
    run(str(source))
    for f in files[3:]:
        f.rename(source / f.name)
    return run(str(source))


def _log_rows(spark, out):
    return spark.read.parquet(f"{out}/alerts").count()


def test_merge_revisions_equals_current_catalog_and_resumes(spark, sf01, duck01, tmp_path):
    state = str(tmp_path / "state")
    first = revisions.merge_revisions(spark, sf01, state_root=state, batch_format="yyyy")
    again = revisions.merge_revisions(spark, sf01, state_root=state, batch_format="yyyy")
    assert first.count() == again.count()
    assert_same(again, duck01, revisions.MERGE_REVISIONS_SQL)
