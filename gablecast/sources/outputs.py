"""Versioned outputs that later runs supersede without deleting any files.

Each write creates a new version folder under the output location, and the latest committed version
is the current output. An interrupted write leaves the previous version intact, in-flight reads can
finish, and a mistyped location never destroys existing files. Concurrent writes to the same
location are not supported.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gablecast.sources import files

_VERSION_GLOB = "version-" + "[0-9]" * 6
_COMMIT_MARKER = "_PUBLISHED"


def publish(spark: SparkSession, location: str, write_fn: Callable[[str], None]) -> str:
    """Write a new version folder with ``write_fn``, commit it and return its path."""
    existing_versions = files.glob_paths(spark, f"{location}/{_VERSION_GLOB}")
    next_version = (
        int(existing_versions[-1].rpartition("-")[2]) + 1 if existing_versions else 1
    )
    path = f"{location}/version-{next_version:06d}"
    write_fn(path)
    files.write_text(spark, f"{path}/{_COMMIT_MARKER}")
    return path


def find_latest_versions(spark: SparkSession, pattern: str) -> list[str]:
    """Return the latest committed version path for each location matching a glob pattern."""
    markers = files.glob_paths(spark, f"{pattern}/{_VERSION_GLOB}/{_COMMIT_MARKER}")
    versions = (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers)
    return list({version.rpartition("/")[0]: version for version in versions}.values())


def current(spark: SparkSession, location: str) -> str:
    """Return the latest committed version path, or ``location`` itself if there is none."""
    path, *other_paths = find_latest_versions(spark, location) or [location]
    if other_paths:
        raise ValueError(f"{location} matches {len(other_paths) + 1} outputs, not one")
    return path


def store(df: DataFrame, location: str) -> DataFrame:
    """Publish ``df`` as Parquet, superseding any previous or partial output, and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, location, df.write.parquet)
    )
