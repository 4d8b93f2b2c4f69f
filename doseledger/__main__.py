"""CLI entry point for `python -m doseledger` and `spark-submit`."""

import sys

from doseledger.cli import main

sys.exit(main())
