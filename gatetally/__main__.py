"""Entry point for ``python -m gatetally`` and ``spark-submit``."""

import sys

from gatetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
