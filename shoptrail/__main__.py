"""CLI entry point: ``python -m shoptrail --help``."""

from shoptrail.cli import main

if __name__ == "__main__":
    main()
