"""Entry point for ``python -m cellwave`` and for ``spark-submit``."""

import sys

from cellwave.cli import main

if __name__ == "__main__":
    sys.exit(main())
