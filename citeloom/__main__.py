"""Run with ``python -m citeloom`` or pass this file to ``spark-submit``."""

import sys

from citeloom.cli import main

sys.exit(main())
