"""``python -m shelfwise <command> ...`` runs the command line (see :mod:`shelfwise.cli`)."""

import sys

from shelfwise.cli import main

sys.exit(main())
