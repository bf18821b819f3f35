"""Entry point for `python -m flightloom.llm` and `spark-submit`."""

import sys

from flightloom.llm.cli import main

sys.exit(main())
