"""Joins of fact rows to code lists. Spark broadcasts a list if its bytes allow, else it shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Attach ``columns`` (dimension column -> new name) of ``dim`` to ``fact`` by exact key match.

    ``how='left'`` keeps every fact row, with NULL names for NULL and unknown keys; ``'inner'``
    drops rows whose key is unknown. Dimension keys are unique, so no fact row is repeated.
    """
    side = dim.select(
        F.col(dim_key).alias("_lookup_key"), *[F.col(c).alias(n) for c, n in columns.items()]
    )
    joined = fact.join(side, fact[fact_key] == F.col("_lookup_key"), how)
    return joined.drop("_lookup_key")


def key_set(dim: DataFrame, dim_key: str, alias: str) -> DataFrame:
    """The distinct keys of a code list under a new name."""
    return dim.select(F.col(dim_key).alias(alias)).distinct()
