"""Entry point for ``python -m quayhouse`` and ``spark-submit``."""

import sys

from quayhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
