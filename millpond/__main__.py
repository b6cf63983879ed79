"""Entry point for `python -m millpond` and spark-submit."""

from millpond.cli import main

if __name__ == "__main__":
    main()
