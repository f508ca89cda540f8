"""Import an archive from a folder of CSV, JSON and GeoJSON files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.archive import RESULT_COLUMNS, Archive
from wardline.plans.boundaries import Boundaries, attach_boundaries, numbered_boundaries, rejected_boundary_files
from wardline.plans.results import numbered_results, rejected_files
from wardline.session import scratch_path
from wardline.sources import folders


class FolderArchive(Archive):
    """Contest files and metadata read from a folder; its lines are read once and kept as a table."""

    def __init__(self, spark: SparkSession, root: str, metadata_path: str):
        staged = scratch_path(spark, "folder-lines")
        folders.contest_file_lines(spark, root).write.parquet(staged)
        super().__init__(spark, root, lines=spark.read.parquet(staged))
        self.metadata = folders.metadata_document(spark, metadata_path)

    def merged_meta(self) -> DataFrame:
        return self.metadata


class FolderBoundaries(Boundaries):
    """Boundary files read from a folder, valid as ``vintages`` says."""

    def __init__(self, spark: SparkSession, root: str, vintages: DataFrame, pad_mode: str = "modal"):
        super().__init__(spark, root, pad_mode)
        self.valid = vintages

    def raw_features(self) -> DataFrame:
        return folders.boundary_file_features(self.spark, self.tables_dir)

    def vintages(self) -> DataFrame:
        return self.valid


@dataclass
class FolderImport:
    """Imported results with their boundaries, and the files that gave none."""

    results: DataFrame
    skipped_files: DataFrame
    rejected_files: DataFrame
    rejected_boundaries: DataFrame


def import_folder(spark: SparkSession, root: str, metadata_path: str, vintages: DataFrame) -> FolderImport:
    """Load every contest file under ``root`` and attach the boundary valid in its year.

    ``vintages`` has ``file_path, valid_from_year, valid_to_year`` for the
    boundary files, named by folder and file name. Raises if the metadata is
    missing or unreadable. Files that are neither contest files nor listed
    boundary files are skipped.
    """
    archive, maps = FolderArchive(spark, root, metadata_path), FolderBoundaries(spark, root, vintages)
    rows = attach_boundaries(numbered_results(archive), numbered_boundaries(maps)).select(
        *RESULT_COLUMNS, "precinct_geometry_id", "valid_from_year", "geometry")
    used = (archive.headers().where("found").select("path")
            .union(vintages.select("file_path")))
    skipped = folders.all_files(spark, root).join(used, "path", "left_anti")
    return FolderImport(rows, skipped, rejected_files(archive), rejected_boundary_files(maps))
