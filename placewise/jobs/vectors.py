"""Search, cluster, compress and audit precomputed vectors.

A vector is valid only if it has the expected dimension and all its elements are finite. Invalid
vectors are excluded from searches and models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnotnull, min_by, xxhash64

from placewise.functions.arrays import (
    is_nonzero_vector,
    is_valid_vector,
    valid_vector_or_null,
)
from placewise.jobs.common import VECTOR_WIDTH
from placewise.learning.reviews import get_majority_cities
from placewise.learning.vectors import KMeansModel, PcaModel
from placewise.operators.approximate import (
    approximate_nearest_join,
    approximate_nearest_self_join,
)
from placewise.operators.dictionaries import city_dictionary
from placewise.operators.lookup import lookup_join
from placewise.operators.matching import FAR_DISTANCE
from placewise.operators.matrices import DECIMALS
from placewise.operators.nearest import VECTOR_COL, SearchConfig, nearest_join
from placewise.operators.neighbours import nearest_self_join
from placewise.reports.gazetteer import validate_vector_cache
from placewise.sources.gazetteer import parse_municipalities
from placewise.sources.tables import Tables
from placewise.storage.scratch import materialize, resolve_work_folder

_DISTANCE_SEARCH = SearchConfig(VECTOR_WIDTH, ["entry_id"])
_COSINE_SEARCH = SearchConfig(VECTOR_WIDTH, ["entry_id"], cosine=True)


def nearest_city_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest cached city vector for each name vector; invalid vectors get nulls."""
    tables = Tables(spark, data_dir)
    return nearest_join(
        _read_name_vectors(tables), _cities(tables), _DISTANCE_SEARCH
    ).drop("rank")


def approximate_nearest_city_vector(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, recall: float = 0.9
) -> DataFrame:
    """Find the approximate nearest city vector for each name vector at a target `recall`.

    If `work_dir` is given, the index is cached there and reused until the city vectors change.
    """
    tables, index_path = Tables(spark, data_dir), None
    cities = _cities(tables).drop("city_key")
    names = _read_name_vectors(tables)
    if work_dir:
        digest = cities.agg(F.hex(bit_xor(xxhash64(*cities.columns)))).first()[0]
        index_path = f"{work_dir}/models/city_cells/{digest}-{recall}"
    matches = approximate_nearest_join(
        names, cities, _DISTANCE_SEARCH, 1, recall, FAR_DISTANCE, index_path
    )
    return matches.drop("rank")


def top_cosine_cities(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Rank the top `k` distinct cities by cosine similarity to each name vector."""
    tables = Tables(spark, data_dir)
    cities = (
        _cities(tables)
        .filter(is_nonzero_vector(VECTOR_COL))
        .groupBy("city_key")
        .agg(
            F.min("entry_id").alias("entry_id"),
            min_by(VECTOR_COL, "entry_id").alias(VECTOR_COL),
        )
    )
    names = _read_valid_name_vectors(tables).filter(is_nonzero_vector(VECTOR_COL))
    ranked = nearest_join(names, materialize(cities), _COSINE_SEARCH, k).filter(
        isnotnull("rank")
    )
    similarity = F.round(1 - col("distance"), DECIMALS)
    return ranked.select(
        "vector_id", "rank", "city_key", similarity.alias("similarity")
    )


def nearest_other_vector(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Find each embedding's exact nearest neighbour; the data need not fit on one machine."""
    embeddings = (
        Tables(spark, data_dir)
        .read("embeddings")
        .withColumnRenamed("embedding", VECTOR_COL)
    )
    matches = nearest_self_join(
        embeddings.filter(is_valid_vector(VECTOR_COL, width)), "vec_id", width
    )
    matches = matches.select(
        "vec_id", col("neighbour_id").alias("match_id"), "distance"
    )
    return embeddings.select("vec_id").join(matches, "vec_id", "left")


def nearest_reviewed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each name vector the majority-vote city label of its nearest reviewed name.

    This covers nicknames and former names, which are far from their city's own vector. The search
    is exact, and both sides of the join grow with the data. Invalid vectors get nulls.
    """
    tables = Tables(spark, data_dir)
    city_labels = materialize(
        get_majority_cities(tables.read("listings"), tables.read("match_reviews"))
    )
    names = _select_valid_vectors(tables.read("name_vectors"), "vector_id", "raw_name")
    names = lookup_join(
        names.toDF("reviewed_id", "cidade", VECTOR_COL), city_labels, "cidade"
    )
    reviewed = materialize(names.filter(isnotnull("city_name")).drop("cidade"))
    search_config = SearchConfig(VECTOR_WIDTH, ["reviewed_id"])
    return nearest_join(_read_name_vectors(tables), reviewed, search_config).drop(
        "rank"
    )


def approximate_similar_names(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find each name's approximate `k` nearest neighbours, so similar names can share a fix."""
    names = _read_valid_name_vectors(Tables(spark, data_dir))
    neighbours = approximate_nearest_self_join(
        names, "vector_id", VECTOR_WIDTH, k, recall
    )
    return neighbours.select("vector_id", "rank", "neighbour_id", "distance")


def cluster_name_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 16
) -> DataFrame:
    """Group the name vectors into `k` clusters with k-means and save the centroids."""
    names = materialize(_read_valid_name_vectors(Tables(spark, data_dir)))
    kmeans = KMeansModel.fit(names, VECTOR_WIDTH, k)
    kmeans.save(spark, f"{resolve_work_folder(spark, work_dir)}/models/cluster_means")
    return kmeans.assign(names).drop(VECTOR_COL)


def compress_name_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dimensions: int = 32,
) -> DataFrame:
    """Reduce the dimensionality of the name vectors with PCA and save the model for reuse."""
    names = _read_valid_name_vectors(Tables(spark, data_dir))
    pca = PcaModel.fit(names, VECTOR_WIDTH, dimensions)
    pca.save(spark, f"{resolve_work_folder(spark, work_dir)}/models/reduction")
    return pca.apply(names).drop(VECTOR_COL)


def audit_vector_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cached city vectors for missing, stale, invalid and duplicate entries."""
    tables = Tables(spark, data_dir)
    dictionary = city_dictionary(
        parse_municipalities(tables.read("municipality_payloads"))
    )
    return validate_vector_cache(tables.read("city_vectors"), dictionary, VECTOR_WIDTH)


def _read_name_vectors(tables: Tables) -> DataFrame:
    vector = valid_vector_or_null("embedding", VECTOR_WIDTH)
    return tables.read_spread("name_vectors").select(
        "vector_id", vector.alias(VECTOR_COL)
    )


def _read_valid_name_vectors(tables: Tables) -> DataFrame:
    return _select_valid_vectors(tables.read_spread("name_vectors"), "vector_id")


def _cities(tables: Tables) -> DataFrame:
    return _select_valid_vectors(tables.read("city_vectors"), "entry_id", "city_key")


def _select_valid_vectors(df: DataFrame, *columns: str) -> DataFrame:
    valid_df = df.filter(is_valid_vector("embedding", VECTOR_WIDTH))
    return valid_df.select(*columns, col("embedding").alias(VECTOR_COL))
