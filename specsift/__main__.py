"""Entry point for ``python -m specsift`` and ``spark-submit``."""

from specsift.cli import main

if __name__ == "__main__":
    main()
