"""Whole jobs and the per-query entry points that run on a folder of report tables."""
