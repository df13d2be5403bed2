"""CLI entry point for ``python -m aislewise`` and ``spark-submit aislewise/__main__.py``."""

from aislewise.cli import main

if __name__ == "__main__":
    main()
