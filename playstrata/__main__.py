"""Entry point for ``python -m playstrata`` and ``spark-submit``."""

from playstrata.cli import main

main()
