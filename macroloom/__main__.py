"""Entry point for `python -m macroloom` and `spark-submit`."""

from macroloom.cli import main

if __name__ == "__main__":
    main()
