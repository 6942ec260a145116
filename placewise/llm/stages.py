"""Pipeline stages that take a DataFrame of documents and return the rows that pass a filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, min_by, struct, to_json

from placewise.functions.columns import quoted
from placewise.llm.jaccard import jaccard_join
from placewise.llm.quality import MIN_GOOD_SCORE, QualityModel, score_quality
from placewise.operators.lookup import lookup_join
from placewise.storage.scratch import materialize_to_table


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_GOOD_SCORE
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score` in `score_quality`, with all columns.

    Null or blank texts are dropped: they resemble no training example, so their scores are
    meaningless.
    """
    scored_df = score_quality(
        _pack_rows(docs.filter(col("text").rlike(r"\S")), "text"), model
    )
    return scored_df.filter(col("score") >= min_score).select("row.*")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` component, with all columns.

    Texts with no words match nothing and are all kept. Rows that share an id are deduplicated by
    keeping the smallest text, with ties broken by the row's JSON representation. Rows with a null
    id are excluded from the comparison and are all kept.
    """
    components_df = jaccard_join(docs.filter(isnotnull("doc_id"))).components()
    decisions_df = components_df.groupBy(col("id").alias("doc_id")).agg(
        F.max(col("id") == col("component_id")).alias("stays"), count("*").alias("rows")
    )
    duplicates_df = materialize_to_table(
        decisions_df.filter("not stays or rows > 1").drop("rows")
    )
    flagged_df = lookup_join(_pack_rows(docs, "doc_id"), duplicates_df, "doc_id")
    result_df = flagged_df.filter(isnull("stays")).select("row")
    if not duplicates_df.filter("stays").isEmpty():
        min_row = min_by("row", struct("row.text", to_json("row")))
        deduplicated_df = flagged_df.filter("stays").groupBy("doc_id").agg(min_row)
        result_df = result_df.union(deduplicated_df.drop("doc_id"))
    return result_df.select("row.*")


def _pack_rows(docs: DataFrame, column: str) -> DataFrame:
    """Select `column` and a `row` struct of all columns, so temporary columns cannot collide."""
    return docs.select(column, struct(*map(quoted, docs.columns)).alias("row"))
