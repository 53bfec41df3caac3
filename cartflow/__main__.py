"""CLI entry point. Run with ``python -m cartflow`` or pass this file to spark-submit."""

from cartflow.cli import main

main()
