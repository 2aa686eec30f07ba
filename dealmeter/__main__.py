"""CLI entry point for ``python -m dealmeter`` and ``spark-submit``."""

from dealmeter.cli import main

if __name__ == "__main__":
    main()
