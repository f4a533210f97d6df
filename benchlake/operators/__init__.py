"""Reusable DataFrame operators: grids, ids, checks, scans, profiles, rollups."""
