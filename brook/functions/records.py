"""Typed columns from delimited lines, and named records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.functions.text import strip_one_cr


def ingest_delimited(lines: DataFrame, fields: list[tuple[str, str]], sep: str = ",",
                     line_col: str = "line", keep: list[str] | None = None,
                     strict: bool = False) -> DataFrame:
    """Split each line on ``sep`` (a literal, not a pattern) and pick fields by position.

    ``fields`` are (name, Spark SQL type) pairs for positions 0, 1, ...;
    extra fields are ignored.  A missing field or a value that does not cast
    gives null, or, with ``strict``, drops the line.  ``keep`` names columns
    of ``lines`` to carry along (for example ``seq``).
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    parts = F.split(strip_one_cr(line_col), pattern, -1)
    cols = [F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    out = lines.select(*(keep or []), *cols)
    if strict:
        raw = [F.get(parts, i) for i in range(len(fields))]
        ok = F.lit(True)
        for c, (name, _) in zip(raw, fields):
            ok = ok & c.isNotNull() & F.col(name).isNotNull()
        out = lines.select(*(keep or []), *cols, ok.alias("_ok")).where("_ok").drop("_ok")
    return out
