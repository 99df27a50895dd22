"""CLI entry point for the corpus jobs: ``python -m chargetide.llm JOB --input FOLDER --output FOLDER``."""

import sys

from chargetide import cli
from chargetide.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.discover_jobs(jobs)))
