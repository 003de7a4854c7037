"""CLI entry point. Run `python -m tablerefinery`, or pass this file to spark-submit."""

import sys

from tablerefinery.cli import main

if __name__ == "__main__":
    sys.exit(main())
