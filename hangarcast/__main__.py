"""CLI entry point for ``python -m hangarcast`` and ``spark-submit``."""

from hangarcast.cli import main

if __name__ == "__main__":
    main()
