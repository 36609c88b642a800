"""Entry point for ``python -m skyheft`` and ``spark-submit``."""

from skyheft.cli import main

if __name__ == "__main__":
    main()
