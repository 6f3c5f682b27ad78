"""CLI entry point for ``python -m quartercast`` and ``spark-submit``."""

from quartercast.cli import main

if __name__ == "__main__":
    main()
