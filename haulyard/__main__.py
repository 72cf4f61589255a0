"""Entry point for `python -m haulyard` and spark-submit."""

from haulyard.cli import main

if __name__ == "__main__":
    main()
