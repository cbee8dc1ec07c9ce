"""CLI entry point: run ``python -m transitloom``, or pass this file to ``spark-submit``."""

from transitloom.cli import main

main()
