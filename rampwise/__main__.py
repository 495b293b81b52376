"""Entry point for ``python -m rampwise``."""

from rampwise.cli import main

main()
