"""Helper for combining report sections into a single DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelane.operators.adapters import union_by_name
from farelane.schemas import Schema, conform_to_schema


def union_report_sections(report_schema: Schema, **sections: DataFrame) -> DataFrame:
    """Union report sections, labeling each row with its ``section`` name and filling missing columns with null."""
    schema = {"section": "string", **report_schema}
    return union_by_name(
        conform_to_schema(
            df.withColumn("section", lit(name)), schema, fill_missing=True
        )
        for name, df in sections.items()
    )
