"""Incremental processing of bars that arrive late."""

from panelforge.streaming.late_bars import landing_dates, start_late_bar_stream

__all__ = ["landing_dates", "start_late_bar_stream"]
