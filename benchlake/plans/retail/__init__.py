"""The retail warehouse workload: derive or load it, lay it out, query it."""
