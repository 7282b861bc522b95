"""Access to the input tables kept together in one folder.

The folder holds ``geo_events``, ``city_list``, ``city_zones`` and ``user_positions``, each as
``<name>.parquet`` (a single file or a folder of files, partitioned by ``date`` for the log).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.sources.cities import parse_cities, read_city_file, read_city_table, read_zones
from geomarts.sources.events import flatten_events, read_events, restrict_dates
from geomarts.sources.positions import read_positions
from geomarts.sources.tables import path_exists


class Tables:
    """The input tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def events(self, start=None, end=None) -> DataFrame:
        """The nested event log, optionally restricted to arrival days [start, end]."""
        return restrict_dates(read_events(self.spark, self.path("geo_events")), start, end)

    def flat(self, start=None, end=None) -> DataFrame:
        """The event log with the nested record flattened into typed columns."""
        return flatten_events(self.events(start, end))

    def raw_cities(self) -> DataFrame:
        """The city list as text: the CSV file if the folder has one, else the Parquet table."""
        csv = f"{self.root}/city_list.csv"
        if path_exists(self.spark, csv):
            return read_city_file(self.spark, csv)
        return read_city_table(self.spark, self.path("city_list"))

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("city_zones"))

    def cities(self, allow: list[str] | None = None) -> DataFrame:
        """Valid city points with their time zones."""
        return parse_cities(self.raw_cities(), self.zones(), allow)

    def positions(self) -> DataFrame:
        return read_positions(self.spark, self.path("user_positions"))

    def arrival_days(self) -> tuple[_dt.date | None, _dt.date | None]:
        """First and last arrival day of the log (one small aggregate over ``date``)."""
        row = self.events().agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        return row["lo"], row["hi"]

    def default_as_of(self) -> _dt.datetime:
        """Run time of a refresh made after the last arrival day: the following midnight."""
        _, hi = self.arrival_days()
        if hi is None:
            return _dt.datetime(1970, 1, 1)
        nxt = hi + _dt.timedelta(days=1)
        return _dt.datetime(nxt.year, nxt.month, nxt.day)
