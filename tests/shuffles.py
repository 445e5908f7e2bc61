"""Extract shuffled columns from a DataFrame's physical plan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def shuffled_columns(df: DataFrame, column: str) -> list[list[str]]:
    """Return the ordered input columns of each shuffle exchange that includes the given column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    exchange_columns = (
        [name.partition("#")[0] for name in names.split(", ")]
        for names in exchange_inputs
    )
    return [names for names in exchange_columns if column in names]
