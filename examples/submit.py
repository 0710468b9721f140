"""Entry point for `spark-submit`. Takes the same arguments as `python -m zonecast`."""

import sys

from zonecast.cli import main

sys.exit(main())
