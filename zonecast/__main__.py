"""Entry point for `python -m zonecast`."""

import sys

from zonecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
