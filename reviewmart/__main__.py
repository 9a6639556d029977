"""Entry point for ``python -m reviewmart`` and for ``spark-submit``."""

from reviewmart.cli import main

if __name__ == "__main__":
    main()
