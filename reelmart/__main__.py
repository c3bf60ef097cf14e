"""Entry point for ``python -m reelmart`` and ``spark-submit``."""

import sys

from reelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
