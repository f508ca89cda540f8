"""Boundary files written anew with one uniform precinct ID on every feature.

Boundary files name their precincts in different ways. The results use ward and
precinct, so features get the same key and then match them in every ward.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.geometry import JSON_MEMBER_PATTERN, json_object_as_text_map, json_unquote
from wardline.functions.text import is_ascii_digits, precinct_key
from wardline.operators.boundaries import boundary_id_fields, named_id
from wardline.plans.boundaries import Boundaries
from wardline.session import scratch_path
from wardline.sources import sinks

DOCUMENT = "struct<features: array<struct<properties: string, geometry: string>>>"


def uniform_ids(features: DataFrame) -> DataFrame:
    """Add ``precinct_id`` to features with JSON text in ``properties``.

    It is the key of ward and precinct, whatever the case of their names. Where
    there is none, it is the ID in the file's own ID property, with zeros in
    front of digits up to five characters. An empty ID is NULL.
    """
    parsed = features.withColumn("members", json_object_as_text_map(F.col("properties")))
    fields = boundary_id_fields(parsed.select("file_path", F.col("members").alias("properties")))

    def first(name: str) -> Column:
        return F.get(F.map_values(F.map_filter("members", lambda key, _: F.lower(key) == name)), 0)

    own = named_id(F.col("members"), F.col("id_field"))
    padded = F.when(is_ascii_digits(own) & (F.length(own) < 5), F.lpad(own, 5, "0")).otherwise(F.nullif(own, F.lit("")))
    return (parsed.join(fields.select("file_path", "id_field"), "file_path")
            .withColumn("precinct_id", F.coalesce(precinct_key(first("ward"), first("precinct")), padded))
            .drop("members", "id_field"))


def with_precinct_id(properties: Column, precinct_id: Column) -> Column:
    """A JSON object with its member ``precinct_id`` set; all others stay as written."""
    members = F.arrays_zip(F.regexp_extract_all(properties, F.lit(JSON_MEMBER_PATTERN), 1).alias("name"),
                           F.regexp_extract_all(properties, F.lit(JSON_MEMBER_PATTERN), 2).alias("value"))
    others = F.transform(F.filter(members, lambda m: json_unquote(m["name"]) != "precinct_id"),
                         lambda m: F.concat(m["name"], F.lit(": "), m["value"]))
    text = F.to_json(F.struct(precinct_id.alias("precinct_id")), {"ignoreNullFields": "false"})
    own = F.array(F.substring(text, F.lit(2), F.length(text) - 2))
    return F.concat(F.lit("{"), F.array_join(F.concat(own, F.coalesce(others, F.array().cast("array<string>"))), ", "), F.lit("}"))


@dataclass
class RekeyedBoundaries:
    """The written features and, per source file, what was written."""

    features: DataFrame
    files: DataFrame


def read_boundary_files(spark: SparkSession, root: str) -> DataFrame:
    """Features of the files written by ``rekey_features``, in file order."""
    files = spark.read.text(root, wholetext=True)
    return (files.select("file_path", F.posexplode(F.from_json("value", DOCUMENT)["features"]).alias("feature_pos", "feature"))
            .select("file_path", "feature_pos",
                    F.from_json("feature.properties", "struct<precinct_id: string>")["precinct_id"].alias("precinct_id"),
                    "feature.properties", "feature.geometry"))


def rekey_features(features: DataFrame, root: str) -> RekeyedBoundaries:
    """Write one GeoJSON document per boundary file under the unused folder ``root``.

    ``features`` has ``file_path, feature_pos, properties, geometry``. The layout
    is ``file_path=<source file>/`` with one file each; a document is one value,
    as large as a city's map. Files without any ID are left out. ``files`` of
    the result has ``file_path, features, without_id, written`` for every file.
    """
    keyed = uniform_ids(features)
    files = (keyed.groupBy("file_path")
             .agg(F.count("*").alias("features"), F.count_if(F.col("precinct_id").isNull()).alias("without_id"))
             .withColumn("written", F.col("without_id") < F.col("features")))
    feature = F.concat(F.lit('{"type": "Feature", "properties": '), with_precinct_id(F.col("properties"), F.col("precinct_id")),
                       F.lit(', "geometry": '), F.coalesce("geometry", F.lit("null")), F.lit("}"))
    ordered = F.array_sort(F.collect_list(F.struct("feature_pos", feature.alias("feature"))))["feature"]
    documents = (keyed.groupBy("file_path").agg(ordered.alias("ordered"), F.count("precinct_id").alias("ids")).where("ids > 0")
                 .select("file_path", F.concat(F.lit('{"type": "FeatureCollection", "features": ['),
                                               F.array_join("ordered", ",\n"), F.lit("]}")).alias("value")))
    sinks.write_text_files(documents, root, ["file_path"])
    return RekeyedBoundaries(read_boundary_files(features.sparkSession, root), files)


def rekey_boundary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every boundary file with uniform precinct IDs and read the files back."""
    return rekey_features(Boundaries(spark, tables_dir).raw_features(), scratch_path(spark, "rekeyed_boundaries")).features
