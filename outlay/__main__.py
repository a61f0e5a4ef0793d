"""CLI entry point for ``python -m outlay``."""

import sys

from outlay.cli import main

if __name__ == "__main__":
    sys.exit(main())
