"""Run any corpus job from the command line: `python -m tillcast.llm JOB --data-dir ...`."""

from tillcast.cli import main
from tillcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
