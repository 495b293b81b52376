"""Entry point for ``python -m rampwise.llm``."""

from rampwise.llm.cli import main

main()
