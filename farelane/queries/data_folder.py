"""Read the tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.adapters import from_raw_names
from farelane.operators.cleaning import clean_trips
from farelane.plans.warehouse import Warehouse
from farelane.schemas import STORED_TRIP_SCHEMA, ZONE_SCHEMA
from farelane.sources.files import read_raw_trips, scan_parquet, read_parquet_stream
from farelane.sources.topics import FolderTopic
from farelane.workspace import create_scratch_dir

# Fixed ingestion timestamp for the built-in queries, so that their results are reproducible.
CLOCK = datetime(2024, 4, 8, 6)


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return scan_parquet(self.spark, self.path(name))

    def raw_trips(self) -> DataFrame:
        """Read the monthly files with their raw column names."""
        return read_raw_trips(self.spark, self.path("meter_trips"))

    def meter_trips(self, *, with_files: bool = False) -> DataFrame:
        """Read the monthly files with the warehouse column names, without cleaning."""
        return from_raw_names(
            read_raw_trips(self.spark, self.path("meter_trips"), with_files=with_files)
        )

    def clean_trips(self) -> DataFrame:
        """Read the monthly files and apply the batch load's cleaning rules."""
        return clean_trips(self.meter_trips())

    def stored_trips(self) -> DataFrame:
        """Read the export of the warehouse trips table."""
        return scan_parquet(self.spark, self.path("stored_trips"), STORED_TRIP_SCHEMA)

    def stored_trip_stream(self) -> DataFrame:
        """Read the exported warehouse trips as a stream."""
        return read_parquet_stream(
            self.spark, self.path("stored_trips"), STORED_TRIP_SCHEMA
        )

    def warehouse(self) -> Warehouse:
        """Create a warehouse in a scratch directory, initialized from the stored trips without copying them."""
        warehouse = Warehouse(self.spark, create_scratch_dir(self.spark, "warehouse"))
        warehouse.trips.adopt(self.path("stored_trips"))
        return warehouse

    def geo_trips(self) -> DataFrame:
        """Read the trips with coordinates, whose timestamps and codes are stored as strings."""
        return self.table("geo_trips")

    def zones(self) -> DataFrame:
        return scan_parquet(self.spark, self.path("zones"), ZONE_SCHEMA)

    def topic(self) -> FolderTopic:
        """Return the archived trip topic."""
        return FolderTopic(self.spark, self.path("trip_messages"))
