"""Entry point for ``python -m barwise`` and ``spark-submit``."""

import sys

from barwise.cli import main

sys.exit(main())
