"""CLI entry point for `python -m riskloom` and `spark-submit riskloom/__main__.py`."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
