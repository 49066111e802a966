"""Daily ingestion of retail-bank accounts and transactions on Apache Spark."""

import logging

__version__ = "0.1.0"

# Applications must configure logging to see job progress, as the CLI does.
logging.getLogger(__name__).addHandler(logging.NullHandler())
