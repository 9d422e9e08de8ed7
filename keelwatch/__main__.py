"""Entry point for ``python -m keelwatch`` and ``spark-submit``."""

from keelwatch.cli import main

main()
