"""CLI entry point for ``python -m demandloom`` and ``spark-submit``."""

from demandloom.cli import main

if __name__ == "__main__":
    main()
