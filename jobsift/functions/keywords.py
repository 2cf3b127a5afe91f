"""Shaping of the skill-match fields for sinks without arrays or floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator used when keyword arrays are stored as text.
PIPE = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_keywords(arr: Column | str) -> Column:
    """Join array elements with '|' in order; null elements are skipped; null or [] gives ''."""
    return F.coalesce(F.concat_ws(PIPE, _col(arr)), F.lit(""))


def coerce_score(score: Column | str) -> Column:
    """Truncate a score toward zero to bigint; null and NaN give null, never an error."""
    s = _col(score)
    return F.when(~F.isnan(s), s.try_cast("bigint"))
