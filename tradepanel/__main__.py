"""Run a job with `python -m tradepanel`, or by passing this file to spark-submit."""

from tradepanel.cli import main

if __name__ == "__main__":
    main()
