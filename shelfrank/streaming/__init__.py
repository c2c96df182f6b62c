"""Structured Streaming jobs that update the tables, features, recommendations and model between batch runs."""
