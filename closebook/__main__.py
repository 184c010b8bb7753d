"""Entry point for `python -m closebook`."""

from closebook.cli import main

main()
