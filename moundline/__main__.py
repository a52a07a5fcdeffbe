"""CLI entry point for `python -m moundline` and `spark-submit`."""

import sys

from moundline.cli import main

if __name__ == "__main__":
    sys.exit(main())
