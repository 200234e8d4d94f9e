"""CLI entry point for `python -m postsieve` and `spark-submit postsieve/__main__.py`."""

import sys

from postsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
