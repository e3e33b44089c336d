"""Entry point for ``python -m tallywind`` and for ``spark-submit``."""

import sys

from tallywind.cli import main

if __name__ == "__main__":
    sys.exit(main())
