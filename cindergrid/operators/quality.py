"""Data quality checks for detections: invalid rows, duplicate deliveries and duplicates across regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import ARRIVAL_ORDER, DETECTION_FIELDS, DETECTION_DEDUP_KEY
from cindergrid.frames import broadcast_if_small, with_pushdown_barrier
from cindergrid.functions.sphere import is_valid_coordinate
from cindergrid.functions.text import finite_decimal, valid_day
from cindergrid.operators.detections import cast_detection_fields
from cindergrid.operators.regions import BOX_EDGES, is_inside_box, parse_region_boxes
from cindergrid.plans.period import WINDOW_DAYS
from cindergrid.workspace import checkpoint

# The detection service's codes for a vegetation fire, and for nominal and high confidence.
VEGETATION_TYPE = "0"
TRUSTED_CONFIDENCES = ["n", "h"]


def classify_detections(
    detections: DataFrame, regions: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Cast detection fields and add a ``status``: 'ok' or the first validation rule that fails.

    Invalid rows keep their original field values in the ``raw`` struct.
    """
    typed = cast_detection_fields(
        detections.withColumn("raw", F.struct(*DETECTION_FIELDS))
    )
    boxes = parse_region_boxes(regions).withColumn("is_configured", F.lit(True))
    frp = F.col("frp")
    status = (
        F.when(
            ~F.coalesce(
                is_valid_coordinate(F.col("latitude"), F.col("longitude")), F.lit(False)
            ),
            "bad_coordinate",
        )
        .when(F.col("acq_date").isNull(), "bad_date")
        .when(F.col("is_configured").isNull(), "unknown_region")
        .when(~is_inside_box(), "outside_box")
        .when(
            ~F.datediff("acq_date", "window_start").between(0, window_days - 1),
            "outside_window",
        )
        .when((F.trim("raw.frp") != "") & (frp.isNull() | (frp < 0)), "bad_frp")
        .otherwise("ok")
    )
    return (
        typed.join(broadcast_if_small(boxes), "region", "left")
        .withColumn("status", status)
        .withColumn("raw", F.when(F.col("status") != "ok", F.col("raw")))
        .drop("is_configured", *BOX_EDGES)
    )


def deduplicate_with_delivery_stats(detections: DataFrame) -> DataFrame:
    """Return the latest record per detection and region, with its delivery count and whether ``frp`` changed."""
    frp = F.col("frp")
    deduplicated = detections.groupBy(*DETECTION_DEDUP_KEY, "region").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "frp")).alias("newest"),
        F.count("*").alias("deliveries"),
        # Wrap in a struct so that nulls are compared like any other value.
        (F.min(F.struct(frp)) != F.max(F.struct(frp))).alias("revised"),
    )
    return deduplicated.select(
        "newest.detection_id",
        "region",
        finite_decimal(F.col("newest.frp")).alias("frp"),
        "deliveries",
        "revised",
    )


def get_latest_detections(
    detections: DataFrame, *fields: str, derived: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate detections within each region, keeping the unparsed ``fields`` of the latest delivery.

    ``derived`` lists columns computed from the deduplication key. They are preserved, as is any partitioning by them.
    """
    group_keys = [*derived, *DETECTION_DEDUP_KEY, "region"]
    latest_record = F.max(F.struct(*ARRIVAL_ORDER, *fields)).alias("newest")
    return (
        detections.groupBy(group_keys)
        .agg(latest_record)
        .select(*group_keys, "newest.*")
    )


def filter_trusted_vegetation_fires(detections: DataFrame) -> DataFrame:
    """Return each detection's latest record, unparsed, if it is a vegetation fire of at least nominal confidence."""
    deduplicated = get_latest_detections(detections, "frp", "confidence", "type")
    return deduplicated.filter(
        (F.trim("type") == VEGETATION_TYPE)
        & F.trim("confidence").isin(TRUSTED_CONFIDENCES)
    )


def count_by_delay(detections: DataFrame) -> DataFrame:
    """Count detections by region and ingestion delay (``delay_days``), with each region's cumulative share."""
    delay = F.datediff(F.col("landed_at").cast("date"), valid_day(F.col("acq_date")))
    region_window = Window.partitionBy("region")
    cumulative_count = F.sum("detection_count").over(
        region_window.orderBy("delay_days")
    )
    counts = detections.groupBy("region", delay.alias("delay_days")).agg(
        F.count("*").alias("detection_count")
    )
    return (
        with_pushdown_barrier(counts, "delay_days")
        .dropna(subset="delay_days")
        .withColumn(
            "share_landed",
            cumulative_count / F.sum("detection_count").over(region_window),
        )
        .select(*counts.columns, "share_landed")
    )


def shared_hits(detections: DataFrame) -> DataFrame:
    """Count the distinct detections shared by each pair of regions, and their share of each region's total.

    Detections are first counted by the set of regions they appear in. Pairs are generated from those few sets
    rather than from individual detections.
    """
    region_sets = checkpoint(
        detections.dropna(subset=["latitude", "longitude", "acq_date"])
        .groupBy(DETECTION_DEDUP_KEY)
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .groupBy("regions")
        .agg(F.count("*").alias("hits"))
    )
    exploded_regions = region_sets.withColumn("region_a", F.explode("regions"))
    region_totals = exploded_regions.groupBy("region_a").agg(
        F.sum("hits").alias("hits_a")
    )
    return (
        exploded_regions.withColumn(
            "region_b",
            F.explode(F.filter("regions", lambda region: region > F.col("region_a"))),
        )
        .groupBy("region_a", "region_b")
        .agg(F.sum("hits").alias("shared_hits"))
        .join(region_totals, "region_a")
        .join(region_totals.toDF("region_b", "hits_b"), "region_b")
        .select(
            "region_a",
            "region_b",
            "shared_hits",
            (F.col("shared_hits") / F.col("hits_a")).alias("share_of_a"),
            (F.col("shared_hits") / F.col("hits_b")).alias("share_of_b"),
        )
    )
