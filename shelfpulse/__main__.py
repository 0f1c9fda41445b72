"""Entry point for ``python -m shelfpulse``."""

import sys

from shelfpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
