"""CLI entry point for the corpus jobs: ``python -m adloom.llm``."""

from adloom.cli import main
from adloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
