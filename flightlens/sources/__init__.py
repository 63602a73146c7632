"""Readers for the fleet's tables, its live feed and its recorded log files."""
