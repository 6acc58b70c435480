"""CLI entry point for the corpus jobs: ``python -m barwise.llm JOB DATA_DIR [options]``."""

import sys

from barwise.cli import main
from barwise.llm.queries import JOBS

sys.exit(main(jobs=JOBS, program="barwise.llm"))
