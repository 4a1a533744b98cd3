"""Entry point for ``python -m flowsieve`` and ``spark-submit``."""

from flowsieve.cli import main

if __name__ == "__main__":
    main()
