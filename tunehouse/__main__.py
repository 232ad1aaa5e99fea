"""CLI entry point, run with `python -m tunehouse` or as the spark-submit application file."""

import sys

from tunehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
