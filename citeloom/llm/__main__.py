"""Run with ``python -m citeloom.llm``."""

from citeloom.llm.cli import main

main()
