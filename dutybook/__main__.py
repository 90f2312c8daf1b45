"""CLI entry point for ``python -m dutybook`` and ``spark-submit dutybook/__main__.py``."""

from dutybook.cli import main

if __name__ == "__main__":
    main()
