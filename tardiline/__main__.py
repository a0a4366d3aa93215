"""Entry point for `python -m tardiline` and spark-submit."""

import sys

from tardiline.cli import main

if __name__ == "__main__":
    sys.exit(main())
