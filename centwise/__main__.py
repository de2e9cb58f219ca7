"""CLI entry point for ``python -m centwise`` and ``spark-submit``."""

import sys

from centwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
