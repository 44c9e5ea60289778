"""CLI entry point. Run `python -m locuslake`, or pass this file to spark-submit."""

import sys

from locuslake.cli import main

sys.exit(main())
