"""Entry point for ``python -m curbcast`` and for ``spark-submit``."""

from curbcast.cli import main

main()
