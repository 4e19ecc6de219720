"""CLI entry point for ``python -m contentrec`` and ``spark-submit``."""

import sys

from contentrec.cli import main

if __name__ == "__main__":
    sys.exit(main())
