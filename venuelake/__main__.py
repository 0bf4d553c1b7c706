"""Entry point for ``python -m venuelake`` and ``spark-submit``."""

import sys

from venuelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
