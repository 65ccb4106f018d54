"""Command-line entry point for the corpus jobs: ``python -m tablewright.llm JOB``."""

from tablewright.cli import main
from tablewright.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
