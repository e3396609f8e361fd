"""CLI entry point for ``python -m pestle`` and ``spark-submit``."""

import sys

from pestle.cli import main

if __name__ == "__main__":
    sys.exit(main())
