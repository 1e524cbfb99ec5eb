"""Entry point for ``python -m shiftlake`` and ``spark-submit``."""

import sys

from shiftlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
