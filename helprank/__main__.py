"""Entry point for `python -m helprank` and for `spark-submit`."""

from helprank.cli import main

if __name__ == "__main__":
    main()
