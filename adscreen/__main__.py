"""Command-line entry point. Can also be passed directly to ``spark-submit``."""

from adscreen.cli import main

if __name__ == "__main__":
    main()
