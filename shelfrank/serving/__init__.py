"""Serving: recommendation lists, caching, fallbacks, related items and model reports."""
