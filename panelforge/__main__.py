"""``python -m panelforge``: the command-line runs of :mod:`panelforge.cli`."""

import sys

from panelforge.cli import main

main(sys.argv[1:])
