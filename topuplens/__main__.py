"""CLI entry point. Run with ``python -m topuplens``, or pass this file to ``spark-submit``."""

from topuplens.cli import main

if __name__ == "__main__":
    main()
