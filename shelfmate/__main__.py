"""Entry point for ``python -m shelfmate``. This file can also be passed to ``spark-submit``."""

from shelfmate.cli import main

if __name__ == "__main__":
    main()
