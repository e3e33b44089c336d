"""Normalization of categorical text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "              " "  　"


def normalize_label(column: str) -> Column:
    """Lowercase a label and trim leading and trailing space separators."""
    return F.btrim(F.lower(column), F.lit(SPACE_SEPARATORS))
