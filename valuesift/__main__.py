"""The entry point for ``python -m valuesift`` and ``spark-submit``."""

import sys

from valuesift.cli import main

if __name__ == "__main__":
    sys.exit(main())
