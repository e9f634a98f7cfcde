"""Micro-batch tests for streaming jobs, covering late data, corrections and replayed batches."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from airshed.jobs.merges import UNKEYED_READINGS
from airshed.schemas import MEASUREMENTS, TABLES
from airshed.session import settings
from airshed.streaming import delivery, readings
from airshed.streaming.running import (
    run_available_now,
    deduplicate_stream,
    for_each_batch,
    read_landing_stream,
    replay,
)
from tests.building import (
    NAN,
    RUN_TIME,
    DataFactory,
    body,
    day,
    make_reading,
    record,
    make_response,
    make_api_reading,
)
from tests.comparing import rows


class StreamHarness:
    """Run a job over a landing directory, restarting from its checkpoint for each input batch."""

    def __init__(
        self, factory: DataFactory, job, table: str = "reading_records"
    ) -> None:
        self._make = factory
        self._job = job
        self._table = table
        self._inbox = factory.folder / "inbox"
        self._checkpoint = factory.folder / "checkpoint"

    def deliver(self, *records: dict) -> None:
        self._make.table(self._table, records).write.parquet(
            str(self._inbox), mode="append"
        )
        self._run()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between processing and the checkpoint commit."""
        commits_dir = self._checkpoint / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f"*{last_batch_id}.crc"),
        ]:
            file.unlink()
        self._run()

    def _run(self) -> None:
        stream_df = read_landing_stream(
            self._make.spark, str(self._inbox), TABLES[self._table]
        )
        run_available_now(self._job(stream_df), str(self._checkpoint))


def test_replay_delivers_each_row_exactly_once_in_three_batches(spark, tmp_path: Path):
    batches = {}

    def job(stream_df):
        return for_each_batch(
            stream_df,
            lambda batch_df, batch_id: batches.update({batch_id: rows(batch_df)}),
        )

    replay(job, str(tmp_path / "replay"), spark.range(90, numPartitions=2))
    assert list(batches) == [0, 1, 2]
    assert sorted(row for batch in batches.values() for row in batch) == [
        (n,) for n in range(90)
    ]


def test_replay_limits_state_partitions_for_small_input(make, spark, tmp_path: Path):
    def job(stream_df):
        return for_each_batch(
            deduplicate_stream(stream_df.select("record_id")), lambda *_: None, "update"
        )

    records_df = make.dataset(reading_records=[record(1, 1, 0, 1.0)]).read(
        "reading_records"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        replay(job, str(tmp_path / "replay"), records_df)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    state_store_dirs = list((tmp_path / "replay/checkpoint/state/0").glob("[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism


def test_late_arriving_stale_record_does_not_overwrite_newer_version(make, layer):
    table = layer.table("stored", MEASUREMENTS)
    unkeyed_table = layer.table("unkeyed", UNKEYED_READINGS)
    table.load(
        make.table("measurements", [make_reading(1, 0, 1.0), make_reading(1, 1, 2.0)])
    )
    job = partial(
        readings.upsert_measurements, measurements=table, unkeyed=unkeyed_table
    )
    harness = StreamHarness(make, job)
    harness.deliver(record(1, 1, 0, None, hour=5), record(2, 1, None, 7.0))
    harness.deliver(
        record(3, 1, 0, 9.0, hour=4), record(4, 1, 2, 3.0), record(5, 1, None, 8.0)
    )
    harness.repeat_last_batch()
    assert rows(table.read(), "value") == [(2.0,), (3.0,), (None,)]
    assert rows(unkeyed_table.read(), "record_id") == [(2,), (5,)]


def test_pages_are_merged_by_response_and_malformed_bodies_are_quarantined(make, layer):
    sensors_df = make.network({7: ("A", "S")}).sensors
    job = partial(readings.ingest_pages, sensors=sensors_df, target=layer)
    harness = StreamHarness(make, job, "measurement_pages")
    harness.deliver(
        make_response(
            5, body(make_api_reading(0, 1.0), make_api_reading(0, 2.0)), sensor_id=7
        )
    )
    harness.deliver(
        make_response(
            4, body(make_api_reading(0, 3.0), make_api_reading(1, 4.0)), sensor_id=7
        ),
        make_response(6, body(make_api_reading(0, 5.0)), sensor_id=8, page=9),
        # Synthetic malformed response bodies.
        make_response(7, "<html>", sensor_id=7),
        make_response(8, "<html>", 502, sensor_id=7),
    )
    harness.repeat_last_batch()
    merged_rows = rows(
        layer.read("page_readings"), "value", "location_id", "response_id"
    )
    assert merged_rows == [(2.0, 7, 5), (4.0, 7, 4), (5.0, None, 6)]
    assert rows(layer.read("unreadable_responses")) == [(7, "<html>")]


def test_each_distinct_version_is_appended_once(make, layer):
    harness = StreamHarness(make, partial(readings.distinct_readings, target=layer))
    harness.deliver(
        record(1, 1, 0, -0.0), record(2, 1, 1, NAN), record(3, 1, None, 1.0)
    )
    initial_files = set(layer.read("distinct_readings").inputFiles())
    harness.deliver(
        record(4, 1, 0, 0.0), record(5, 1, 1, None), *[record(6, 1, 0, 2.0)] * 20
    )
    harness.repeat_last_batch()
    harness.deliver(record(7, 1, 0, 2.0))
    assert rows(layer.read("distinct_readings"), "value") == [(0.0,), (2.0,), (None,)]
    assert initial_files < set(layer.read("distinct_readings").inputFiles())


def corrupt_files(table, months: set[int]) -> None:
    """Overwrite the files in the given month partitions with invalid data so that any read fails."""
    files = table.read(months).inputFiles()
    assert files
    for file in files:
        Path(urlparse(file).path).write_bytes(b"junk")


def test_session_batch_does_not_read_or_rewrite_old_partitions(make, layer):
    harness = StreamHarness(make, partial(delivery.sensor_sessions, target=layer))
    harness.deliver(
        record(1, 1, 0, None, hour=-24 * 60), record(2, 1, 0, None, hour=24 * 16)
    )
    corrupt_files(layer.table("sensor_sessions"), {202405})
    harness.deliver(record(3, 1, 0, None, hour=24 * 17))
    assert layer.table("sensor_sessions").months() == [202405, 202408]
    assert rows(layer.table("sensor_sessions").read({202408}), "record_count") == [(2,)]


def test_late_record_merges_two_sessions(make, layer):
    harness = StreamHarness(make, partial(delivery.sensor_sessions, target=layer))
    initial_records = [
        record(n, 1, 0, None, hour) for n, hour in enumerate([0, 72, 108.001])
    ]
    harness.deliver(*initial_records)
    assert layer.read("sensor_sessions").count() == 3
    harness.deliver(record(7, 1, None, None, hour=36), *initial_records)
    harness.repeat_last_batch()
    sessions = (
        layer.read("sensor_sessions").orderBy("session_start").toArrow().to_pydict()
    )
    assert sessions["record_count"] == [3, 1]
    assert sessions["session_end"][0] == RUN_TIME + timedelta(hours=72)


def test_response_is_counted_once_in_each_of_two_sliding_windows(make, layer):
    def job(stream_df):
        return delivery.request_health(
            stream_df.selectExpr("'sensors' AS source", "*"), layer
        )

    harness = StreamHarness(make, job, "sensor_responses")
    later_response = make_response(
        1, None, 429, fetched_at=RUN_TIME + timedelta(minutes=5)
    )
    harness.deliver(later_response)
    harness.deliver(
        later_response, make_response(2, "<html>"), make_response(3, None, status=None)
    )
    windows = rows(layer.read("request_health"))
    assert [window[2:] for window in windows] == [
        (2, 1, 0, 1),
        (3, 1, 1, 1),
        (1, 0, 1, 0),
    ]
