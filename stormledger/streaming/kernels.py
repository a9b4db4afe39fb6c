"""Per-group state of the streams for ``applyInPandasWithState``.

Each group's state holds the current readings of one city: at most one row per
calendar day, so state per key is bounded by the calendar.  It is one packed value, so that neither merging nor storing it
handles single readings in Python.  A new batch is merged into the state (latest
``fetched_at`` wins per date; exact repeats collapse).  Results therefore do not
depend on arrival order or on how often the stream restarts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd


def merged_readings(state: bytes | None, batches: Iterable[pd.DataFrame], measures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Stored readings of the group merged with the new rows, latest fetched per day; and the days of the new rows."""
    kind = np.dtype([("day", "i8"), ("fetched", "i8"), *[(m, "f8") for m in measures]])
    parts = [np.frombuffer(state or b"", kind)]
    for batch in batches:
        part = np.empty(len(batch), kind)
        for name in kind.names:
            part[name] = batch[name].to_numpy()
        parts.append(part)
    rows = np.concatenate(parts)
    new_days = rows["day"][len(parts[0]):]
    rows = rows[np.lexsort((rows["fetched"], rows["day"]))]
    return rows[np.append(rows["day"][1:] != rows["day"][:-1], True)], new_days


def day_of_year(days: np.ndarray) -> np.ndarray:
    """Ordinal day of the year, from 0, of days since 1970."""
    dates = days.astype("datetime64[D]")
    return (dates - dates.astype("datetime64[Y]")).astype(int)


def year(days: np.ndarray) -> np.ndarray:
    """Calendar year of days since 1970."""
    return days.astype("datetime64[D]").astype("datetime64[Y]").astype(int) + 1970
