"""Entry point for `python -m scorehall` and spark-submit."""

from scorehall.cli import main

if __name__ == "__main__":
    main()
