"""Record versions: the feed re-sends corrected diagnosis records under the same id.

The current version of a record is its row with the latest ``etl_loaded_at``;
rows equal in id and load time are identical copies, so no tie remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID = "condition_occurrence_id"
LOADED = "etl_loaded_at"


def latest_versions(df: DataFrame, key: str = ID, order: str = LOADED) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns unchanged.

    ``max`` over a struct led by the load time picks the latest row in a single
    aggregation; versions per record are few, so no group is large.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("_v")
    out = df.groupBy(key).agg(latest)
    return out.select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *others]]).select(*df.columns)
