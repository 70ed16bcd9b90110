"""Keyed merge of an update set into current rows.

One full outer join on the key (both sides hold one row per key, so the join
has no hot keys): keys only in the current rows stay as they are, keys only
in the updates are inserted, keys in both take the updated columns. An
optional change stamp moves only when an updated value really differs (null
equals null).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str], update_columns: Sequence[str],
                 stamp_column: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Rows of ``current`` merged with ``updates`` (columns of ``current``)."""
    columns = current.columns
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in columns])
    u = updates.select(*[F.col(x).alias(f"u_{x}") for x in columns])
    cond = None
    for k in keys:
        term = F.col(f"c_{k}") == F.col(f"u_{k}")
        cond = term if cond is None else cond & term
    j = c.join(u, cond, "full")
    in_c = F.col(f"c_{keys[0]}").isNotNull()
    in_u = F.col(f"u_{keys[0]}").isNotNull()
    changed = F.lit(False)
    for x in update_columns:
        changed = changed | ~F.col(f"c_{x}").eqNullSafe(F.col(f"u_{x}"))
    out = []
    for x in columns:
        if x in keys or x in update_columns:
            out.append(F.when(in_u, F.col(f"u_{x}")).otherwise(F.col(f"c_{x}")).alias(x))
        elif stamp_column is not None and x == stamp_column:
            stamp = F.lit(now).cast("timestamp")
            out.append(F.when(in_u & ~in_c, stamp).when(in_u & in_c & changed, stamp)
                       .otherwise(F.col(f"c_{x}")).alias(x))
        else:
            out.append(F.when(in_c, F.col(f"c_{x}")).otherwise(F.col(f"u_{x}")).alias(x))
    return j.select(*out)
