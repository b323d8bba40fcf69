"""CLI entry point. Run ``python -m daybook`` or pass this file to ``spark-submit``."""

import sys

from daybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
