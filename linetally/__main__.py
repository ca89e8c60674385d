"""Run a path-to-path job: ``python -m linetally <job> <input path> <output path>``."""

import sys

from linetally.cli import main

sys.exit(main())
