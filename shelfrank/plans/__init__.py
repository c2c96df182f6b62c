"""Resumable multi-stage jobs: the warehouse build and the nightly refresh."""
