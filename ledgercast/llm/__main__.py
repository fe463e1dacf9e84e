"""Corpus CLI entry point for ``python -m ledgercast.llm`` and ``spark-submit``."""

from ledgercast.llm.cli import main

if __name__ == "__main__":
    main()
