"""Test the streaming jobs with late rows, replays, restarts and crashes."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import pytest

from millpond.jobs.keyed import KeyedJob
from millpond.jobs.text import TextJob
from millpond.plans.settings import JobSettings
from millpond.storage.topics import SinkConfig
from tests import brute_force
from tests.awkward_log import PAYLOADS
from tests.support import FileStreamSource, to_multiset, delete_last_commit


def test_keyed_job_recovers_state_and_quarantine_after_crash(spark, tmp_path, work_dir):
    rng = random.Random(1)
    events = [
        (n, rng.choice([1] * 9 + [None, n % 9]), rng.choice(PAYLOADS), None)
        for n in range(1500)
    ]
    rng.shuffle(events)
    settings = JobSettings(statesize=10, stateratio="10,20,0,10,10")
    source = FileStreamSource(spark, tmp_path, "keyed_events")

    source.add(events[:900])
    KeyedJob(source.stream, work_dir, settings).flow.drain()
    job = KeyedJob(source.stream, work_dir, settings)
    delete_last_commit(job.flow.checkpoint)
    source.add(events[800:])
    job.flow.drain()

    slot_expr = (
        "row_number() over (partition by stage, event_key order by age desc) as slot"
    )
    buffers_df = job.buffers().selectExpr(
        "stage", "event_key", slot_expr, "event_id", "payload"
    )
    assert to_multiset(buffers_df) == brute_force.build_keyed_buffer_rows(
        events, settings.stages
    )
    assert to_multiset(job.quarantined()) == Counter(
        event for event in events + events[800:900] if event[1] is None
    )


def test_drained_text_job_does_not_republish(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    source.add([(message,) for message in PAYLOADS * 2])
    job = TextJob(source.stream, work_dir)
    job.drain()
    job.drain()
    assert to_multiset(job.published()) == {
        ("test", None, message): 2 for message in PAYLOADS if message is not None
    }
    assert to_multiset(job.quarantined()) == {(None,): 2}


def test_text_job_writes_to_custom_sink(spark, tmp_path, work_dir):
    source = FileStreamSource(spark, tmp_path, "text_messages")
    source.add([("7",)])
    TextJob(
        source.stream,
        work_dir,
        "probes",
        SinkConfig("json", {"path": str(tmp_path / "out")}),
    ).drain()
    assert to_multiset(spark.read.json(str(tmp_path / "out"))) == {("probes", "7"): 1}
    assert not Path(work_dir, "topic").exists()
