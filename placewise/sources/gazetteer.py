"""Parse national municipality list downloads: `(payload_id, body)` rows, each a JSON array."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, posexplode_outer, struct, when

from placewise.functions import json_values
from placewise.functions.columns import quoted
from placewise.functions.json_values import VALUE_SCHEMA
from placewise.operators.sizes import materialize_with_size, inherit_size_estimate
from placewise.storage.outputs import publish_table

log = logging.getLogger(__name__)


def parse_municipalities(payloads: DataFrame, name_field: str = "nome") -> DataFrame:
    """Return one `(payload_id, pos, code, nome, uf)` row per named element of each valid payload."""
    return _filter_named_rows(_unpacked(payloads, name_field))


def load_municipalities(payloads: DataFrame, report_path: str) -> DataFrame:
    """Like `municipalities`, but also report the payloads that are not a JSON array.

    Each is parsed once. The unreadable ones are written to `report_path`, with a warning.
    """
    exploded = materialize_with_size(_unpacked(payloads, "nome"))
    unreadable = exploded.filter(isnotnull("unreadable")).select("unreadable.*")
    if not publish_table(unreadable, report_path).isEmpty():
        log.warning(
            "Some municipality payloads cannot be read; they are listed in %s",
            report_path,
        )
    return inherit_size_estimate(_filter_named_rows(exploded), exploded)


def _unpacked(payloads: DataFrame, name_field: str) -> DataFrame:
    """Return one row per element, or one with the whole payload in `unreadable` if parsing fails."""
    schema = f"array<struct<id {VALUE_SCHEMA}, {quoted(name_field)} {VALUE_SCHEMA}, UF struct<sigla {VALUE_SCHEMA}>>>"
    elements = get("parsed", 0)
    element = col("element")
    unreadable = when(elements.isNull(), struct(*map(quoted, payloads.columns)))
    return (
        json_values.with_parsed_json(payloads, {"parsed": ("array(body)", schema)})
        .withColumn("unreadable", unreadable)
        .select(
            "payload_id",
            "unreadable",
            posexplode_outer(elements).alias("pos", "element"),
        )
        .select(
            "payload_id",
            col("pos").cast("bigint"),
            json_values.as_integer(element["id"]).alias("code"),
            json_values.as_string(element[name_field]).alias("nome"),
            json_values.as_string(element["UF"]["sigla"]).alias("uf"),
            "unreadable",
        )
    )


def _filter_named_rows(exploded: DataFrame) -> DataFrame:
    return exploded.filter(isnotnull("nome")).drop("unreadable")
