"""Normalise, embed and cluster raw place names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placewise.encoders.base import Encoder, explode_nonzero_weights
from placewise.encoders.pieces import WordPieceEncoder
from placewise.encoders.spelling import TRIGRAM_ENCODER
from placewise.functions.text import fold_key, slugify, title_case, transliterate
from placewise.jobs.common import open_run
from placewise.operators.matching import get_distinct_place_names, typed_cities
from placewise.operators.nearest import VECTOR_COL
from placewise.reports.spellings import estimate_monthly_name_counts, cluster_spellings
from placewise.session import repartition_across_cores
from placewise.sources.tables import Tables
from placewise.storage.outputs import publish_table
from placewise.storage.scratch import resolve_work_folder


def place_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the folded key, ASCII spelling, title case and URL slug of each raw name."""
    names = _names(spark, data_dir).withColumn("ascii_name", transliterate("name"))
    return names.select(
        "name",
        fold_key("name").alias("folded"),
        "ascii_name",
        title_case("ascii_name").alias("title_name"),
        slugify("ascii_name").alias("slug"),
    )


def embed_place_names(
    spark: SparkSession, data_dir: str, encoder: Encoder = TRIGRAM_ENCODER
) -> DataFrame:
    """Embed each raw name as a unit vector and return its non-zero buckets and weights."""
    return explode_nonzero_weights(
        encoder.embed(_names(spark, data_dir), "name"), "name"
    )


def embed_with_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Embed each raw name with the stored WordPiece model and write the vectors."""
    encoder = WordPieceEncoder(Tables(spark, data_dir).read("model_pieces"))
    vectors = encoder.infer(_names(spark, data_dir), "name")
    published = publish_table(
        vectors.withColumn("encoder_id", lit(encoder.encoder_id)),
        f"{resolve_work_folder(spark, work_dir)}/name_vectors",
    )
    return published.select("name", "n_pieces", col(VECTOR_COL).alias("embedding"))


def cluster_city_spellings(
    spark: SparkSession, data_dir: str, max_distance: float = 0.5
) -> DataFrame:
    """Cluster raw city names by spelling similarity, without using a dictionary."""
    return cluster_spellings(
        typed_cities(open_run(spark, data_dir).listings), max_distance
    )


def approximate_spelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names to embed per month, to size a run cheaply."""
    return estimate_monthly_name_counts(open_run(spark, data_dir).listings)


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        get_distinct_place_names(Tables(spark, data_dir).read("listings"))
    )
