"""CLI entry point for the text jobs: ``python -m tallyfit.llm JOB --data-dir DIR [options]``."""

from tallyfit.cli import main
from tallyfit.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
