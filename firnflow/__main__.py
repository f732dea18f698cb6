"""CLI entry point, run as ``python -m firnflow`` or passed as the script to ``spark-submit``."""

from firnflow.cli import main

if __name__ == "__main__":
    main()
