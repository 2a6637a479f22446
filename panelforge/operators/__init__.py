"""Reusable DataFrame operators: time series, cross sections, sessions, joins, calendars."""
