"""CLI entry point for ``python -m racetrace`` and ``spark-submit racetrace/__main__.py``."""

from racetrace.cli import main

if __name__ == "__main__":
    main()
