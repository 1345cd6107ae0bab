"""CLI entry point for ``python -m adloom`` and ``spark-submit``."""

from adloom.cli import main

if __name__ == "__main__":
    main()
