"""Which fields JSON records really have, compared with the expected ones."""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {str: "text", bool: "boolean", int: "number", float: "number", list: "list", type(None): "null"}
LOG_FIELDS = {"timestamp": "text", "equipment_id": "text", "metadata.firmware": "text", "metadata.protocol": "text",
              "metrics.engine_temp_c": "number", "metrics.hydraulic_psi": "number", "metrics.rpm": "number"}


def record_fields(record: str | None) -> dict[str, str]:
    """The dotted paths of a record's fields with their types; none if it is no object."""
    def walk(value: dict, before: str) -> None:
        for name, item in value.items():
            if isinstance(item, dict):
                walk(item, f"{before}{name}.")
            else:
                found[before + name] = TYPES[type(item)]
    found: dict[str, str] = {}
    try:
        value = json.loads(record or "null")
    except ValueError:
        value = None
    if isinstance(value, dict):
        walk(value, "")
    return found


def field_drift(records: DataFrame, expected: Mapping[str, str] = LOG_FIELDS) -> DataFrame:
    """Fields that records (file_date, record as JSON text) have beyond the expected ones
    (``unknown``), lack (``missing``) or hold with another type (``retyped``), per
    landing date, with the records and machines concerned.  Null fits any type.  An
    object that holds fields is not a field itself, and an unreadable record lacks all.

    Records are first counted by their shape, which Spark reads from their VARIANT
    form.  There are few shapes, and only one record of each is looked at closer."""
    variant = F.try_parse_json("record")
    # Numbers of different lengths have different types; they are one shape.
    shape = F.regexp_replace(F.schema_of_variant(variant), r"DECIMAL\(\d+,\d+\)|BIGINT|DOUBLE|FLOAT", "NUMBER")
    counted = records.select("file_date", "record", shape.alias("shape"),
                             F.try_variant_get(variant, "$.equipment_id", "string").alias("machine")) \
        .groupBy("file_date", "shape", "machine").agg(F.count("*").alias("n"), F.min("record").alias("record"))

    @F.pandas_udf("array<struct<field:string,finding:string>>")
    def findings(examples: pd.Series) -> pd.Series:
        def compare(record: str | None) -> list[dict[str, str]]:
            found = record_fields(record)
            parents = {name[:i] for name in expected for i, letter in enumerate(name) if letter == "."}
            kinds = {name: "unknown" for name in found if name not in expected and name not in parents}
            kinds |= {name: "missing" if name not in found else "retyped" for name, kind in expected.items()
                      if found.get(name) not in (kind, "null")}
            return [{"field": field, "finding": finding} for field, finding in kinds.items()]
        return examples.map(compare, na_action=None)

    return (counted.select("file_date", "machine", "n", F.inline(findings("record")))
            .groupBy("file_date", "field", "finding", "machine").agg(F.sum("n").alias("n"))
            .groupBy("file_date", "field", "finding").agg(F.sum("n").alias("records"), F.count("machine").alias("machines")))
