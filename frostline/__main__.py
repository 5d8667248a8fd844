"""CLI entry point for both ``python -m frostline`` and ``spark-submit``."""

from frostline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
