"""Entry point for ``python -m tallyfit`` and for ``spark-submit``."""

from tallyfit.cli import main

if __name__ == "__main__":
    main()
