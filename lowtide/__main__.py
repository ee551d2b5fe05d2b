"""CLI entry point for ``python -m lowtide`` and ``spark-submit``."""

from lowtide.cli import main

if __name__ == "__main__":
    main()
