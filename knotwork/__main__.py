"""CLI entry point for ``python -m knotwork`` and ``spark-submit``."""

from knotwork.cli import main

if __name__ == "__main__":
    main()
