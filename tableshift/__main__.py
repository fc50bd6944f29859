"""Entry point for ``python -m tableshift`` and for spark-submit."""

import sys

from tableshift.cli import main

if __name__ == "__main__":
    sys.exit(main())
