"""Entry point for ``python -m watchtally`` and spark-submit."""

from watchtally.cli import main

if __name__ == "__main__":
    main()
