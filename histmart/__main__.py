"""Entry point for ``python -m histmart`` and ``spark-submit``."""

import sys

from histmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
