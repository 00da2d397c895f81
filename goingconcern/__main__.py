"""Run a job with ``python -m goingconcern``, or by passing this file to ``spark-submit``."""

from goingconcern.cli import main

if __name__ == "__main__":
    main()
