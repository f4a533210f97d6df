"""Readers for the benchmark inputs: tables, flat files, INI texts, JSON and CSV."""
