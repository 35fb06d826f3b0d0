"""Spark jobs that turn crawled city profile pages into a normalised store and analyse it."""

__version__ = "0.1.0"
