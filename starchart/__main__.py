"""CLI entry point, also used as the application file for ``spark-submit``."""

import sys

from starchart.cli import main

sys.exit(main())
