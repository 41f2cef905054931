"""Entry point for corpus jobs: run ``python -m leadsieve.llm JOB DATA_DIR``, or pass this file to ``spark-submit``."""

import sys

from leadsieve.cli import main
from leadsieve.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
