"""Entry point for ``python -m fleetwatt`` and ``spark-submit``."""

import sys

from fleetwatt.cli import main

if __name__ == "__main__":
    sys.exit(main())
