"""Entry point for ``python -m chargetide`` and ``spark-submit``."""

import sys

from chargetide.cli import main

if __name__ == "__main__":
    sys.exit(main())
