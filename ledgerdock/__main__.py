"""Entry point for ``python -m ledgerdock`` and ``spark-submit``."""

from ledgerdock.cli import main

main()
