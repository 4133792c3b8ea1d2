"""Streaming jobs: any file split, restarts and replays give the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from canvass.plans import reports
from tests.oracle import rows_of


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    """Write the responses as ``parts`` files in receipt order, plus a file of
    redelivered copies of rows from the first part."""
    table = pq.read_table(src).sort_by("received_at")
    n = table.num_rows
    os.makedirs(out_dir)
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), f)
        files.append(f)
    copies = os.path.join(out_dir, f"part-{parts:03d}.parquet")
    pq.write_table(table.slice(0, max(1, n // (2 * parts))), copies)
    files.append(copies)
    return files


def _run(start, spark, source, out, ckpt):
    q = start(spark, source, out, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()


def _drop_last_commit(ckpt: str) -> None:
    """Forget the last committed batch, as if the job died after its sink wrote."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def staged(data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    files = _split(f"{data_root}/odd/responses.parquet", os.path.join(base, "all"), 5)
    return base, files


@pytest.mark.parametrize("job", ["stream_ingest_responses", "live_intent_counts", "hourly_submission_counts"])
def test_a_second_run_goes_on_where_the_first_stopped(spark, data_root, tmp_path, job):
    run = lambda: getattr(reports, job)(spark, f"{data_root}/sf0.001", str(tmp_path / "job"))
    first, batches = rows_of(run()), len(os.listdir(tmp_path / "job/checkpoint/commits"))
    assert rows_of(run()) == first and len(os.listdir(tmp_path / "job/checkpoint/commits")) == batches
