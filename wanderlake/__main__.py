"""Entry point for `python -m wanderlake`."""

from wanderlake.cli import main

if __name__ == "__main__":
    main()
