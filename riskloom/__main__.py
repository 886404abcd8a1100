"""Entry point for running a job with ``python -m riskloom`` or ``spark-submit``."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
