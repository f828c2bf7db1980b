"""Entry point for `python -m shelfspark` and `spark-submit`."""

from shelfspark.cli import main

if __name__ == "__main__":
    main()
