"""CLI entry point for `python -m roadtoll` and `spark-submit`."""

from roadtoll.cli import main

if __name__ == "__main__":
    main()
