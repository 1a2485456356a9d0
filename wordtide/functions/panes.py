"""Time panes for sliding windows.

A sliding window of length L and slide S is the union of L / S consecutive
panes of length S. Every window is named by its end, in epoch seconds, and
covers [end - L, end). Aggregating per pane first and then combining panes
keeps the fan-out per (pane, key) instead of per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pane_start(ts: str | Column, slide_s: int = 10) -> Column:
    """Start of the pane holding ``ts``, in epoch seconds (a multiple of slide)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return (F.floor(micros / F.lit(slide_s * 1_000_000)) * F.lit(slide_s)).cast("long")


def window_ends(pane: str | Column, length_s: int, slide_s: int = 10) -> Column:
    """Ends of all windows of ``length_s`` that contain the pane starting at ``pane``."""
    pane = F.col(pane) if isinstance(pane, str) else pane
    return F.sequence(pane + F.lit(slide_s), pane + F.lit(length_s), F.lit(slide_s).cast("long"))


def panes_of_window(window_end: str | Column, length_s: int, slide_s: int = 10) -> Column:
    """Starts of the panes that make up the window ending at ``window_end``."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    return F.sequence(end - F.lit(length_s), end - F.lit(slide_s), F.lit(slide_s).cast("long"))
