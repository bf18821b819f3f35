"""Entry point for `python -m flightloom` and `spark-submit`."""

import sys

from flightloom.cli import main

sys.exit(main())
