"""CLI entry point for ``python -m hazelot`` and ``spark-submit``."""

from hazelot.cli import main

if __name__ == "__main__":
    main()
