"""Entry point for ``python -m pixelfold`` and ``spark-submit``."""

from pixelfold.cli import main

main()
