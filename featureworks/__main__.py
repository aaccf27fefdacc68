"""CLI entry point for ``python -m featureworks`` and ``spark-submit``."""

from featureworks.cli import main

main()
