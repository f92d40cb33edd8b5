"""Entry point for ``python -m hoptally`` and ``spark-submit``."""

from hoptally.cli import main

if __name__ == "__main__":
    main()
