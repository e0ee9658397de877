"""The command line of the corpus jobs: ``python -m parcelworks.llm JOB --input-dir DIR --output-dir DIR``."""

import sys

from parcelworks.catalog import get_module_jobs
from parcelworks.cli import main
from parcelworks.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
