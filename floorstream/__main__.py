"""Entry point for ``python -m floorstream`` and ``spark-submit``."""

from floorstream.cli import main

main()
