"""Entry point for ``python -m flightloom`` and ``spark-submit``."""

import sys

from flightloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
