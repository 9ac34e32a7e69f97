"""CLI entry point for `python -m jobscope` and `spark-submit jobscope/__main__.py`."""

from jobscope.cli import main

if __name__ == "__main__":
    main()
