"""Entry point for ``python -m shelflake`` and ``spark-submit``."""

from shelflake.cli import main

main()
