"""Lazy access to the raw tables under a root folder and to the tables
built from them. Built tables are declared once and shared, so a job that
needs several of them plans them as one DAG (Spark reuses identical
exchanges inside a query)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chequer.plans import models
from chequer.session import configure
from chequer.sinks import exists
from chequer.sources.tables import read_table, table_path


class Tables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def earlier(self, *names: str) -> list[DataFrame]:
        """Those of the raw tables that exist; a first load finds none."""
        return [self.raw(name) for name in names if exists(self.spark, table_path(self.root, name))]

    @cached_property
    def sessions(self) -> DataFrame:
        return models.build_sessions(self.raw("sessions"))

    @cached_property
    def driver_seasons(self) -> DataFrame:
        return models.build_driver_seasons(self.raw("drivers"), self.sessions)

    @cached_property
    def lap_times(self) -> DataFrame:
        return models.build_lap_times(
            self.raw("laps"), self.raw("stints"), self.raw("pit"), self.raw("race_control"), self.sessions
        )

    @cached_property
    def driver_season_stats(self) -> DataFrame:
        return models.build_driver_season_stats(self.lap_times, self.sessions, self.driver_seasons)

    def built(self) -> dict[str, DataFrame]:
        """The three published tables under their contract names."""
        return {
            "sessions": self.sessions,
            "lap_times": self.lap_times,
            "driver_season_stats": self.driver_season_stats,
        }
