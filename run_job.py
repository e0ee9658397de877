"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m parcelworks``."""

import sys

from parcelworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
