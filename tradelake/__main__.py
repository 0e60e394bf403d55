"""Entry point for ``python -m tradelake``."""

from tradelake.cli import main

if __name__ == "__main__":
    main()
