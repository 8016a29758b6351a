"""Projection and type conformance of whole frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Keep and rename columns: a list keeps names, a dict maps source -> output name."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def conform_types(df: DataFrame, schema: StructType, lenient: bool = True) -> DataFrame:
    """Cast columns to ``schema`` by name; lenient casts give NULL where a value does not fit.

    Columns absent from ``df`` become NULL of the declared type; extra columns are dropped.
    """
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            out.append((c.try_cast(field.dataType) if lenient else c.cast(field.dataType)).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)
