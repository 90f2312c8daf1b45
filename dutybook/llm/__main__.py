"""Run one corpus job: ``python -m dutybook.llm --help``."""

from dutybook.cli import main
from dutybook.llm.queries import JOBS

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
