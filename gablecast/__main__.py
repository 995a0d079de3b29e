"""Entry point for ``python -m gablecast`` and ``spark-submit``."""

from gablecast.cli import main

if __name__ == "__main__":
    main()
