"""Entry point for ``python -m cardhouse`` and ``spark-submit``."""

from cardhouse.cli import main

if __name__ == "__main__":
    main()
