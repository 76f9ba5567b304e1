"""Entry point for ``python -m permitscape`` and ``spark-submit``."""

from permitscape.cli import main

if __name__ == "__main__":
    main()
