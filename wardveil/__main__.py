"""Entry point for ``python -m wardveil`` and ``spark-submit``."""

import sys

from wardveil.cli import main

sys.exit(main())
