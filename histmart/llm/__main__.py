"""Entry point for ``python -m histmart.llm`` and ``spark-submit``."""

import sys

from histmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
