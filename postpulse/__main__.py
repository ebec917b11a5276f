"""CLI entry point: run `python -m postpulse` or pass this file to `spark-submit`."""

from postpulse.cli import main

if __name__ == "__main__":
    main()
