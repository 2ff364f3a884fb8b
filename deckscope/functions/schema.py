"""Schema-driven projections."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snake_case(name: str) -> str:
    """API camelCase to snake_case: ``elixirCost`` -> ``elixir_cost``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def flattened_columns(schema: T.StructType, sep: str = "_", prefix: str = "", path: Column | None = None,
                      rename=snake_case) -> list[Column]:
    """Columns that flatten nested structs to ``parent<sep>child`` names, leaving
    arrays (lists) as they are."""
    out = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`") if path is None else path.getField(field.name)
        name = f"{prefix}{rename(field.name)}"
        if isinstance(field.dataType, T.StructType):
            out.extend(flattened_columns(field.dataType, sep, f"{name}{sep}", col, rename))
        else:
            out.append(col.alias(name))
    return out


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten every struct column of ``df`` into top-level columns."""
    return df.select(*flattened_columns(df.schema, sep))
