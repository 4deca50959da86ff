"""Streaming job tests. A job restarted after a mid-batch crash must match the output of an uninterrupted run."""

import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from cindergrid.operators.skew import HARMLESS_ROWS
from cindergrid.sources.tables import TABLE_SCHEMAS
from cindergrid.sources.versioned import VersionedTable
from cindergrid.streaming.episodes import keep_episodes
from cindergrid.streaming.health import keep_feed_health
from cindergrid.streaming.hits import keep_first_deliveries
from cindergrid.streaming.joins import (
    enrich_detections,
    join_two_feeds,
    materialize_weather,
)
from cindergrid.streaming.runner import small_state_session
from cindergrid.streaming.statistics import keep_regional_statistics
from cindergrid.streaming.totals import keep_cell_day_totals, keep_window_totals
from tests.builders import (
    archive,
    day,
    detection,
    make_dataframe,
    landed,
    moment,
    stored,
)
from tests.compare import assert_same_rows, collect_rows
from tests.faults import fail_next_call


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a table's source directory and returns a stream over it."""

    def append_rows(table: str, *rows: dict) -> DataFrame:
        source_dir = str(tmp_path / table)
        make_dataframe(spark, table, list(rows)).coalesce(1).write.mode(
            "append"
        ).parquet(source_dir)
        return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(source_dir)

    return append_rows


@pytest.fixture
def assert_survives_a_crash(deliver, tmp_path, monkeypatch):
    """Check recovery when a job's second batch fails after its first table write but before Spark commits the batch."""

    def assert_recovers(
        job, table: str, first_batch: list[dict], second_batch: list[dict]
    ) -> None:
        path = str(tmp_path / "disturbed")
        job(deliver(table, *first_batch), path=path)
        stream = deliver(table, *second_batch)
        fail_next_call(monkeypatch, VersionedTable, "publish", afterwards=True)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(stream, path=path)
        expected_df = job(stream, path=str(tmp_path / "undisturbed"))
        assert not expected_df.isEmpty()
        assert_same_rows(job(stream, path=path), expected_df)

    return assert_recovers


@pytest.mark.parametrize(
    "name", ["totals", "windows", "hits", "episodes", "enrichment", "two_feeds"]
)
def test_detection_jobs_recover_from_crash(
    spark, tmp_path, deliver, assert_survives_a_crash, name
):
    archives = [archive(days=[0, 1])]
    job = {
        "totals": lambda: keep_cell_day_totals,
        "windows": lambda: lambda stream, path: keep_window_totals(stream, path)[0],
        "hits": lambda: keep_first_deliveries,
        "episodes": lambda: keep_episodes,
        "enrichment": lambda: partial(
            enrich_detections,
            weather=materialize_weather(
                make_dataframe(spark, "weather_archives", archives), str(tmp_path / "w")
            ),
        ),
        "two_feeds": lambda: partial(
            join_two_feeds, archives=deliver("weather_archives", *archives)
        ),
    }[name]()
    assert_survives_a_crash(
        job,
        "detections",
        [detection()],
        [detection(landed_at=moment(90)), detection(on=1)],
    )


def test_regional_statistics_recover_from_crash(assert_survives_a_crash):
    rows = [stored(frp, temp_max=frp**2) for frp in (1.0, 2.0, 4.0)]
    assert_survives_a_crash(
        keep_regional_statistics, "cell_day_history", rows[:1], rows[1:]
    )


def test_late_detection_rewrites_only_its_month_partition(deliver, tmp_path):
    path = str(tmp_path / "totals")
    before_df = keep_cell_day_totals(
        deliver("detections", detection(on=0), detection(on=300)), path
    )
    after_df = keep_cell_day_totals(
        deliver("detections", detection(on=0, landed_at=moment(301))), path
    )
    assert sorted(collect_rows(after_df.select("date", "detection_count"))) == [
        (day(0), 2),
        (day(300), 1),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_late_detection_merges_episodes_across_months(deliver, tmp_path):
    path = str(tmp_path / "episodes")
    assert (
        keep_episodes(
            deliver("detections", detection(on=-6), detection(on=-2)), path
        ).count()
        == 2
    )
    merged_df = keep_episodes(
        deliver("detections", detection(on=-4), detection(on=-2)), path
    )
    assert collect_rows(
        merged_df.select("start_date", "end_date", "active_days", "detection_count")
    ) == [(day(-6), day(-2), 3, 4)]


def test_window_closes_after_grace_period_and_stores_late_rows_separately(
    deliver, tmp_path
):
    path = str(tmp_path / "windows")
    metric_columns = ["on_time_count", "late_count", "total_frp", "is_closed"]
    windows_df, _ = keep_window_totals(
        deliver("detections", detection(landed_at=moment(11.99))), path
    )
    assert collect_rows(windows_df.select(metric_columns)) == [(1, 0, 1.0, False)]
    late_detection = detection(landed_at=moment(12))
    windows_df, late_df = keep_window_totals(
        deliver("detections", late_detection), path
    )
    assert collect_rows(windows_df.select(metric_columns)) == [(1, 1, 1.0, True)]
    assert collect_rows(late_df.select("detection_id")) == [
        (late_detection["detection_id"],)
    ]


def test_stream_join_matches_late_weather_and_ignores_stale_updates(deliver, tmp_path):
    detection_stream = deliver("detections", detection())

    def ingest_and_get_temp_max(*archives: dict) -> list[tuple]:
        joined_df = join_two_feeds(
            detection_stream,
            deliver("weather_archives", *archives),
            str(tmp_path / "joined"),
        )
        return collect_rows(joined_df.select("temp_max"))

    assert ingest_and_get_temp_max() == []
    assert ingest_and_get_temp_max(archive(temp_max=[20.0], landed_at=moment(900))) == [
        (20.0,)
    ]
    assert ingest_and_get_temp_max(archive(temp_max=[30.0], landed_at=moment(1))) == [
        (20.0,)
    ]
    assert ingest_and_get_temp_max(archive(temp_max=[None], landed_at=moment(901))) == [
        (None,)
    ]


def test_stream_join_merges_and_writes_with_one_shuffle_and_one_sort(
    deliver, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        if "/sides/" in path:
            writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    join_two_feeds(
        deliver("detections", detection()),
        deliver("weather_archives", archive()),
        str(tmp_path / "joined"),
    )
    operators = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


@pytest.mark.parametrize("repeats", [2, HARMLESS_ROWS])
def test_stream_join_preserves_null_regions_and_duplicate_detections_regardless_of_skew(
    deliver, tmp_path, repeats
):
    def ingest_and_join(detections: list[dict], archives: list[dict]) -> DataFrame:
        streams = deliver("detections", *detections), deliver(
            "weather_archives", *archives
        )
        joined_df = join_two_feeds(*streams, str(tmp_path / "joined"))
        return joined_df.select(
            "region", "date", "detection_count", "total_frp", "temp_max"
        )

    assert ingest_and_join(
        [detection(lat=None), detection(acq_date=None)], [archive(lat=None)]
    ).isEmpty()
    fires = [
        detection(frp=2),
        detection(frp=None, region=None),
        detection(on=40),
        detection(on=80),
    ]
    assert ingest_and_join(fires * 2, []).isEmpty()
    skewed_archive = archive(days=[0] * repeats, temp_max=[9.0] * (repeats - 1) + [5.0])
    undated_archive = archive(days=[0, 40, 41, None], temp_max=[7.0], landed_at=None)
    assert_same_rows(
        ingest_and_join(
            fires[:1],
            [skewed_archive, skewed_archive, undated_archive, archive(region=None)],
        ),
        [
            ("north", day(0), 3, 6.0, 5.0),
            (None, day(0), 2, None, 1.0),
            ("north", day(40), 2, 2.0, None),
        ],
    )


def test_feed_health_counts_out_of_order_rows_and_reports_days_without_data(
    deliver, tmp_path
):
    def ingest_and_get_health(*rows: dict, today=None) -> list[tuple]:
        return sorted(
            collect_rows(
                keep_feed_health(
                    deliver("detections", *rows), str(tmp_path / "health"), today
                )
            )
        )

    initial = ingest_and_get_health(
        detection("n/a", landed_at=moment(1.5)),
        detection(landed_at=moment(3), region="south"),
    )
    empty_days = [("north", day(2), 0, 0, 0, None), ("north", day(3), 0, 0, 0, None)]
    assert initial == [
        ("north", day(1), 1, 1, 0, 1),
        *empty_days,
        ("south", day(3), 1, 0, 0, 3),
    ]
    updated = ingest_and_get_health(
        detection(on=-3, frp=None, landed_at=moment(1.99)), today=day(4)
    )
    outage_days = [(region, day(4), 0, 0, 0, None) for region in ("north", "south")]
    assert updated == sorted(
        [("north", day(1), 2, 1, 1, 4), *initial[1:], *outage_days]
    )


@pytest.mark.parametrize(
    ("job", "rewritten"),
    [(keep_episodes, 1), (keep_cell_day_totals, 1), (keep_first_deliveries, 0)],
)
def test_late_row_affects_only_its_region_month_partition(
    deliver, tmp_path, monkeypatch, job, rewritten
):
    path = str(tmp_path / "table")
    original_read = VersionedTable.read
    partitions_read = set()
    rows = [
        detection(on=offset, region=region)
        for offset in range(5, 180, 30)
        for region in ("north", "far south")
    ]
    before = set(job(deliver("detections", *rows), path).inputFiles())

    def spy_read(table: VersionedTable, labels=None) -> DataFrame:
        partitions_read.update(labels or [])
        return original_read(table, labels)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    after = set(
        job(
            deliver("detections", detection(on=6, landed_at=moment(400))), path
        ).inputFiles()
    )
    assert (
        len(before),
        len(before - after),
        len(after - before),
        len(partitions_read),
    ) == (12, rewritten, 1, 1)


def test_late_detection_updates_episode_ending_months_later(deliver, tmp_path):
    path = str(tmp_path / "episodes")
    keep_episodes(
        deliver("detections", *[detection(on=offset) for offset in range(0, 201, 2)]),
        path,
    )
    episodes_df = keep_episodes(deliver("detections", detection(on=71)), path)
    assert collect_rows(
        episodes_df.select("start_date", "end_date", "active_days")
    ) == [(day(0), day(200), 102)]


def test_small_state_session_does_not_modify_shared_session_config(
    spark, with_settings
):
    with_settings({"spark.sql.ansi.enabled": "false"})
    original_conf = spark.conf.getAll
    session = small_state_session(spark)
    assert spark.conf.getAll == original_conf and session.conf.getAll == {
        **original_conf,
        "spark.sql.shuffle.partitions": "4",
    }
