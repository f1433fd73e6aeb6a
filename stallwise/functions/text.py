"""Normalize place names and quote SQL string literals."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip its accents, and collapse and trim whitespace."""

    # Spark has no built-in Unicode decomposition. The UDF is nested so that it is pickled by
    # value and the executors do not need the package installed.
    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = F.regexp_replace(decompose(F.lower(name)), r"[\x{0300}-\x{036F}]", "")
    return F.trim(F.regexp_replace(unaccented, r"[ \t\r\n]+", " "))


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
