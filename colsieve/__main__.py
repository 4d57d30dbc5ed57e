"""Entry point for ``python -m colsieve`` and ``spark-submit``."""

from colsieve.cli import main

if __name__ == "__main__":
    main()
