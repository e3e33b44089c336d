"""Command-line entry point for text jobs: ``python -m tallywind.llm --help``."""

import sys

from tallywind.cli import main
from tallywind.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
