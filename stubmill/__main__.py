"""CLI entry point for ``python -m stubmill`` and spark-submit."""

import sys

from stubmill.cli import main

sys.exit(main())
