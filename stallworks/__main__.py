"""CLI entry point for `python -m stallworks` and `spark-submit stallworks/__main__.py`."""

from stallworks.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
