"""CLI entry point for ``python -m labelmill`` and ``spark-submit``."""

from labelmill.cli import main

if __name__ == "__main__":
    main()
