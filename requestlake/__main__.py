"""Entry point for ``python -m requestlake``."""

import sys

from requestlake.cli import main

sys.exit(main())
