"""Entry point for ``python -m roaslake`` and ``spark-submit``."""

import sys

from roaslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
