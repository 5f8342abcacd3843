"""CLI entry point for `python -m kerf` and spark-submit."""

from kerf.cli import main

raise SystemExit(main())
