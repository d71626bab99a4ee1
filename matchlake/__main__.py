"""Entry point for ``python -m matchlake`` and ``spark-submit``."""

from matchlake.cli import main

if __name__ == "__main__":
    main()
