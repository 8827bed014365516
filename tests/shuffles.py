"""Test helper that reads shuffle statistics from a DataFrame's executed plan."""

import io
import re
from contextlib import redirect_stdout


def get_shuffle_row_counts(df) -> list[float]:
    """Execute ``df`` and return the row count of each shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return [float(count) for count in counts]
