"""Structured Streaming jobs that read crawl output from landing directories."""
