"""CLI entry point for the corpus jobs: ``python -m rentframe.llm JOB DATA_DIR [options]``."""

from rentframe.cli import build_parser, main
from rentframe.jobs import get_module_jobs
from rentframe.llm import jobs

if __name__ == "__main__":
    main(parser=build_parser(get_module_jobs(jobs), "rentframe.llm"))
