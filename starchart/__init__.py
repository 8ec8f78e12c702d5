"""Spark pipelines to load, audit and analyse a star schema of patient and allergy NDJSON feeds."""

__version__ = "0.1.0"
