"""Allow and block rules for URLs, applied as a sort-merge range join.

Reversing the host labels turns ``example.org/es/`` into the key ``org.example#/es/``, so the URLs that match the rule
form the interval of keys with that prefix. A URL has one key for its host and one for each parent domain. Rules and
URLs are sorted together, and a single sweep tracks the open intervals on a stack. The intervals nest, so the top of
the stack is the longest matching rule. Neither side has to fit in memory.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.functions.grid import explode_range
from cindergrid.llm.expressions import pack_passthrough_columns
from cindergrid.llm.tables import checkpoint_and_coalesce
from cindergrid.operators.skew import salted_join
from cindergrid.session import PARTITIONS_SETTING

RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Number of salts a skewed domain gets for each task's worth of keys.
SALTS_PER_TASK = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest rule wins, then
    the longer host, then 'block' over 'allow'. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Host matching is ASCII case-insensitive. A URL that is null or lacks '://' has an empty host and path. Rules without
    a host or verdict are ignored, and rules without a path match every path. Duplicate pages get identical results,
    and duplicate rules count once.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    rows = pack_passthrough_columns(
        pages, ["host", "path", "rule", "verdict"], host=_ascii_lower(host), path=path
    )
    url_counts = checkpoint_and_coalesce(rows.groupBy("host", "path").count())
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    priority = F.struct(F.length("rule"), "depth", "verdict", "rule")
    best_rules = (
        _find_matching_rules(url_counts, rules)
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return salted_join(rows, best_rules, url_counts, "left").select(
        "row.*", "host", "path", "best.rule", verdict
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _find_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each URL, return the longest matching rule at each domain level of its host."""
    labels = F.reverse(F.split("host", r"\."))
    n_salts = F.col("salts")
    intervals = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    intervals = intervals.withColumns(
        {"domain": F.array_join(labels, "."), "rule": F.concat("host", "path")}
    )
    max_depth = rules.agg(F.max(F.size(labels))).first()[0] or 1
    depths = explode_range(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
    points = urls.select("host", "path", depths.alias("depth"))
    points = points.withColumn(
        "domain", F.array_join(F.slice(labels, 1, F.col("depth")), ".")
    )

    # Fewer than ``n_buckets`` domains can exceed ``bucket_size`` points, which bounds the broadcast size.
    n_buckets = SALTS_PER_TASK * int(urls.sparkSession.conf.get(PARTITIONS_SETTING))
    bucket_size = max(points.count() / n_buckets, 1)
    hot_domains = (
        points.groupBy("domain")
        .agg(F.ceil(F.count("*") / bucket_size).alias("salts"))
        .filter(n_salts > 1)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_domains), "domain", "left")
            .fillna(1, ["salts"])
            .withColumn("salt", salt)
        )

    merged = (
        with_salt(points, F.pmod(F.xxhash64("host", "path"), n_salts))
        .unionByName(
            with_salt(intervals, explode_range(F.lit(0), n_salts - 1)),
            allowMissingColumns=True,
        )
        .repartition("domain", "salt")
        .select(
            "host",
            "path",
            "depth",
            "rule",
            "verdict",
            F.concat_ws("#", "domain", "path").alias("key"),
        )
        .sortWithinPartitions("key", F.col("rule").isNull())
    )
    return merged.mapInArrow(
        _match_longest_prefixes,
        "host string, path string, depth int, rule string, verdict string",
    )


def _match_longest_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sweep sorted keys for longest-prefix matches. A rule is active from its key until a key lacks that prefix."""
    stack = []
    for batch in batches:
        matched_indices, rules, verdicts = [], [], []
        events = zip(
            *[batch[name].to_pylist() for name in ("key", "rule", "verdict")],
            strict=True
        )
        for row_index, (key, rule, verdict) in enumerate(events):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                matched_indices.append(row_index)
                rules.append(stack[-1][1])
                verdicts.append(stack[-1][2])
        if matched_indices:
            points = batch.select(["host", "path", "depth"]).take(matched_indices)
            yield points.append_column("rule", pa.array(rules)).append_column(
                "verdict", pa.array(verdicts)
            )
