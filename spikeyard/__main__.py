"""Entry point for `python -m spikeyard` and `spark-submit`."""

from spikeyard.cli import main

if __name__ == "__main__":
    main()
