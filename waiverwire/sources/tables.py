"""Input tables of the service, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder below ``data_dir``. Reads go
through ``spark.read.parquet`` so that column pruning and filter push-down reach
the scan; jobs select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "player_directory",
    "leagues",
    "league_rosters",
    "league_lists",
    "landed_pages",
    "snapshot_files",
    "position_overrides",
    "excluded_players",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(data_dir, name))
