"""Timetable and realtime history analytics, implemented as DataFrame transformations."""
