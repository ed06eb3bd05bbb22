"""Command-line entry point for the corpus jobs: `python -m chainlake.llm JOB DATA_DIR --output FOLDER`."""

from chainlake.cli import main
from chainlake.jobs import find_module_jobs
from chainlake.llm import jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(jobs))
