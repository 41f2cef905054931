"""Entry point for ``python -m leadsieve`` and ``spark-submit``."""

import sys

from leadsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
