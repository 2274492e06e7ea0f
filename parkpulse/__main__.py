"""Entry point for ``python -m parkpulse`` and for ``spark-submit``."""

from parkpulse.cli import main

if __name__ == "__main__":
    main()
