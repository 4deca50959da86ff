"""Study configuration, read from a TOML file such as ``examples/study.toml``."""

import os
import re
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cindergrid.frames import create_small_dataframe
from cindergrid.models.forest import ForestSettings
from cindergrid.plans.period import Period
from cindergrid.sources.database import DatabaseTable
from cindergrid.sources.http import HttpFetcher
from cindergrid.sources.tables import TABLE_SCHEMAS


@dataclass(frozen=True)
class Study:
    """A study's storage paths, regions and period, and its service and database connection settings.

    In ``services``, ``database`` and ``spark``, ``${NAME}`` expands to that environment variable, so that
    secrets stay out of the file. A variable is required only by the commands that use its section. Analysing
    a published table requires only ``report`` and ``database``.
    """

    report: str
    landing: str = ""
    table: str = ""
    snapshot: str = ""
    regions: dict = field(default_factory=dict)
    incremental: bool = False
    period: dict = field(default_factory=dict)
    forest: dict = field(default_factory=dict)
    services: dict = field(default_factory=dict, repr=False)
    database: dict = field(default_factory=dict, repr=False)
    spark: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str) -> "Study":
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def region_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, region["bbox"], region["lat"], region["lon"])
            for name, region in self.regions.items()
        ]
        return create_small_dataframe(spark, rows, TABLE_SCHEMAS["study_regions"])

    def observation_period(self) -> Period:
        return Period(**self.period)

    def forest_settings(self) -> ForestSettings:
        return ForestSettings(**self.forest)

    def service(self, name: str) -> HttpFetcher:
        return HttpFetcher(**_expand_env_vars(self.services[name]))

    def database_table(self, spark: SparkSession) -> DatabaseTable | None:
        return (
            DatabaseTable(spark, **_expand_env_vars(self.database))
            if self.database
            else None
        )

    def spark_settings(self) -> dict:
        return _expand_env_vars(self.spark)


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _lookup_env_var, value)
        if isinstance(value, str)
        else value
    )


def _lookup_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise ValueError(
            f"the configuration needs the environment variable {mention[1]}"
        )
    return os.environ[mention[1]]
