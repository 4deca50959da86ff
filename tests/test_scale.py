"""Tests for physical plans and data skew handling, which checking results on small datasets cannot cover."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid import frames
from cindergrid.functions.text import valid_day
from cindergrid.operators import energy, skew, weather
from cindergrid.queries import all_queries
from cindergrid.sources import versioned
from cindergrid.sources.tables import InputTables
from cindergrid.workspace import checkpoint, shared_folder
from tests.builders import archive, day, detection, moment, write_tables
from tests.compare import assert_same_rows, collect_rows

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("grid_snap", 0),
        ("region_assign", 0),
        ("cell_day_totals", 1),
        ("dedupe_detections", 1),
    ],
)
def test_plans_are_jvm_only_with_expected_shuffle_count(
    spark, sample_dir, plan_of, name, shuffles
):
    operators = steps(plan_of(QUERIES[name](spark, sample_dir)))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", operator)
    ]


def test_cell_day_join_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["cell_day_join"](spark, sample_dir))
    assert (
        "struct<region:string,latitude:string,longitude:string,acq_date:string,frp:string>"
        in plan
    )
    assert "partial_count" in plan and "Broadcast" not in plan
    assert len([line for line in plan.splitlines() if "trim(latitude" in line]) == 1


@pytest.mark.parametrize(
    "name", ["cell_day_join", "nearest_weather_join", "local_day_join", "region_assign"]
)
def test_generated_methods_stay_below_jit_size_limit(
    spark, sample_dir, with_settings, capsys, name
):
    """The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them makes scans several times slower."""
    with_settings({"spark.sql.adaptive.enabled": False})
    QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_cell_day_join_parses_each_numeric_column_once(
    spark, sample_dir, with_settings, capsys
):
    with_settings({"spark.sql.adaptive.enabled": False})
    QUERIES["cell_day_join"](spark, sample_dir).explain("codegen")
    assert capsys.readouterr().out.count("Double.valueOf") == 3


def test_region_assign_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, awkward_dir, plan_of, monkeypatch
):
    expected_df = QUERIES["region_assign"](spark, awkward_dir)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    result_df = QUERIES["region_assign"](spark, awkward_dir)
    assert "Broadcast" in plan_of(expected_df) and "Broadcast" not in plan_of(result_df)
    assert_same_rows(result_df, expected_df)


def test_join_groups_salts_hot_key_above_broadcast_limit(
    spark, with_settings, monkeypatch
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(30_000, numPartitions=40).withColumn(
        "key", F.expr("IF(id % 2 = 0, -1, id)")
    )
    counts_df = df.groupBy("key").count()
    broadcast_join_df = skew.join_groups(df, counts_df, ["key"], size="count")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 400)
    salted_join_df = skew.join_groups(df, counts_df, ["key"], size="count")
    assert_same_rows(salted_join_df, broadcast_join_df)
    partition_sizes_df = (
        salted_join_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 30_000 / 4


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_condition_matches_hot_key_with_few_false_positives(spark, hot_key):
    df = spark.range(60_000).withColumn("key", F.expr(f"IF(id % 5 = 0, {hot_key}, id)"))
    non_skewed_df = df.filter(~skew.build_hot_key_condition(df, ["key"]))
    assert (
        non_skewed_df.filter("id % 5 = 0").isEmpty() and non_skewed_df.count() > 45_000
    )
    assert df.filter(~skew.build_hot_key_condition(df, ["id"])).count() == 60_000


def test_write_layout_splits_skewed_partition_and_limits_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_TASK", 1000)
    df = spark.range(10_000).selectExpr(
        "id", "IF(id < 900, nullif(id % 3, 0), -1) AS key"
    )
    table = versioned.VersionedTable(
        spark, str(tmp_path), "id bigint, key bigint", F.col("key")
    )
    table.replace(table.laid_out(df, ["id"]))
    rows_per_file = Counter(
        collect_rows(table.read().select("key", F.input_file_name()))
    )
    files_per_key = Counter(key for key, _ in rows_per_file)
    assert (
        max(rows_per_file.values()) < 1200
        and max(files_per_key[key] for key in (None, 1, 2)) <= 2
    )
    assert_same_rows(table.read(), df)
    assert_same_rows(table.read([""]), df.filter("key IS NULL"))


def test_aqe_splits_skewed_weather_key_in_cell_day_join(
    spark, with_settings, tmp_path, plan_of
):
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "4k",
        "advisoryPartitionSizeInBytes": "4k",
    }
    with_settings(
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_settings.items()}
    )
    archives = [
        archive(days=[0] * 50, temp_max=[index + step / 50 for step in range(50)])
        for index in range(400)
    ]
    archives.append(archive(5.0))
    data_dir = write_tables(
        tmp_path, detections=[detection(), detection(5)], weather_archives=archives
    )
    joined_df = QUERIES["cell_day_join"](spark, data_dir).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in joined_df.collect())
    assert "skew=true" in plan_of(joined_df) and rows_per_task.total() == 20_001
    assert max(rows_per_task.values()) <= 20_000 / min(
        spark.sparkContext.defaultParallelism, 3
    )


@pytest.mark.parametrize(("name", "copies"), [("resolve_weather_conflicts", 60)])
def test_weather_explode_bounds_rows_per_task(
    spark, tmp_path, monkeypatch, name, copies
):
    lat_indices = [
        *range(60 * spark.sparkContext.defaultParallelism),
        *range(20),
        *[0] * copies,
    ]
    archives = [
        archive(lat / 4, days=range(10), temp_max=[float(index)] * 10)
        for index, lat in enumerate(lat_indices)
    ]
    data_dir = write_tables(tmp_path, weather_archives=archives)
    expected = collect_rows(QUERIES[name](spark, data_dir))
    original_weather_rows = weather.weather_rows
    rows_per_task = Counter()

    def spy_weather_rows(archives):
        rows_per_task.update(
            collect_rows(original_weather_rows(archives).select(F.spark_partition_id()))
        )
        return original_weather_rows(archives)

    monkeypatch.setattr(weather, "DAYS_PER_TASK", 100)
    monkeypatch.setattr(weather, "weather_rows", spy_weather_rows)
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
    assert (
        rows_per_task.total() == 10 * len(archives)
        and max(rows_per_task.values()) <= 300
    )


def test_overpass_and_daily_energy_aggregations_each_shuffle_once(
    spark, sample_dir, plan_of
):
    overpasses_df = energy.aggregate_overpasses(
        InputTables(spark, sample_dir).detections()
    )
    assert [
        steps(plan_of(df)).count("Exchange")
        for df in (overpasses_df, energy.daily_energy(overpasses_df))
    ] == [1, 2]


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (skew.HARMLESS_ROWS, 3)])
def test_overpass_aggregation_deduplicates_skewed_and_edge_case_detections(
    spark, tmp_path, plan_of, copies, shuffles
):
    def make_row(lat, frp, **overrides) -> dict:
        return detection(lat, frp=frp, **{"type": "0", "acq_time": "5", **overrides})

    key_variants = [
        make_row("10.00", 2),
        make_row(10.0, 4, acq_time="0005"),
        *[make_row(10.0, 8, satellite=None)] * 2,
    ]
    same_id = [
        make_row(10.01, 16, detection_id=0),
        make_row(10.01, 100, detection_id=0),
    ]
    retracted = [
        make_row(10.02, 500),
        make_row(10.02, 500, type=None),
        make_row(10.03, 500),
        make_row(10.03, None),
    ]
    invalid = [
        make_row(None, 1),
        make_row(10.0, 1, acq_date="2020-1-5"),
        make_row(10.0, 1, acq_time=None),
    ]
    other_groups = [make_row(10.0, 7, region=None), make_row(10.0, 3, on=1)] * 2
    rows = [
        *[make_row(10.0, 1)] * copies,
        *key_variants,
        *same_id,
        *retracted,
        *invalid,
        *other_groups,
    ]
    overpasses_df = energy.aggregate_overpasses(
        InputTables(spark, write_tables(tmp_path, detections=rows)).detections()
    )
    assert_same_rows(
        overpasses_df.selectExpr(
            "region",
            "date_from_unix_date(int(moment DIV 86400))",
            "moment % 86400",
            "power",
        ),
        [
            ("north", day(0), 300, 31.0),
            (None, day(0), 300, 7.0),
            ("north", day(1), 300, 3.0),
        ],
    )
    assert steps(plan_of(overpasses_df)).count("Exchange") == shuffles


def test_overpass_aggregation_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(energy, "DETECTIONS_PER_TASK", 100)
    data_dir = write_tables(
        tmp_path, detections=[detection(on=offset, type="0") for offset in range(4000)]
    )
    overpasses_df = energy.aggregate_overpasses(
        InputTables(spark, data_dir).detections()
    )
    rows_per_task = Counter(collect_rows(overpasses_df.select(F.spark_partition_id())))
    assert rows_per_task.total() == 4000 and max(rows_per_task.values()) <= 150


def test_overpass_aggregation_accepts_already_parsed_dates(spark, awkward_dir):
    raw_df = InputTables(spark, awkward_dir).detections()
    typed_df = raw_df.withColumn("acq_date", valid_day(F.col("acq_date")))
    assert_same_rows(
        energy.aggregate_overpasses(typed_df), energy.aggregate_overpasses(raw_df)
    )


def test_aggregation_runs_before_anti_join(spark, plan_of):
    counts_df = spark.range(100).groupBy((F.col("id") % 5).alias("key")).count()
    unmatched_df = skew.anti_join_groups(counts_df, spark.range(3).toDF("key"), ["key"])
    operators = steps(plan_of(unmatched_df))
    assert "HashAggregate" not in operators[operators.index("SortMergeJoin") :]
    assert_same_rows(unmatched_df, [(3, 20), (4, 20)])


@pytest.mark.parametrize("name", ["daily_fire_clusters", "stream_weather_enrichment"])
def test_salting_preserves_results(spark, sample_dir, monkeypatch, name):
    expected = collect_rows(QUERIES[name](spark, sample_dir))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "MAX_SALTED_GROUPS", 50)
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
