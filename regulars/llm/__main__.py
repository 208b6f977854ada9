"""Command-line entry point for the corpus jobs: `python -m regulars.llm <job> <data folder> --save <path>`."""

from regulars.cli import discover_jobs, main
from regulars.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
