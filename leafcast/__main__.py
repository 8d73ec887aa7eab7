"""Entry point for ``python -m leafcast`` and ``spark-submit``."""

from leafcast.cli import main

if __name__ == "__main__":
    main()
