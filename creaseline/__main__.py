"""Entry point for ``python -m creaseline`` and ``spark-submit``."""

import sys

from creaseline.cli import main

if __name__ == "__main__":
    sys.exit(main())
