"""CLI entry point for ``python -m shelfrank`` and ``spark-submit``."""

from shelfrank.cli import main

main()
