"""CLI entry point for the corpus jobs: ``python -m frostline.llm <job> <data directory> [options]``."""

import sys

from frostline.catalog import discover_jobs
from frostline.cli import main
from frostline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
