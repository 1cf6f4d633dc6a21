"""CLI entry point for ``python -m poolscope`` and ``spark-submit``."""

from poolscope.cli import main

if __name__ == "__main__":
    main()
