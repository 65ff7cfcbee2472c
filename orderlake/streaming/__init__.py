"""Structured Streaming jobs: bronze landing, cleaning and gold upkeep as drops arrive."""
