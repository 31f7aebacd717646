"""CLI for the corpus jobs: `python -m spikeyard.llm JOB DATA_DIR [options]`."""

from spikeyard.catalog import discover_jobs
from spikeyard.cli import main
from spikeyard.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
