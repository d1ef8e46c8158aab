"""CLI entry point for `python -m claimflow` and spark-submit."""

import sys

from claimflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
