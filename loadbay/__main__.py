"""CLI entry point for `python -m loadbay` and `spark-submit loadbay/__main__.py`."""

import sys

from loadbay.cli import main

sys.exit(main())
