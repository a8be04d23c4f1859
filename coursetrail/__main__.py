"""Command-line entry point."""

from coursetrail.cli import main

if __name__ == "__main__":
    main()
