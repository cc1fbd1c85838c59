"""Entry point for `python -m cellweave` and `spark-submit`."""

import sys

from cellweave.cli import main

sys.exit(main())
