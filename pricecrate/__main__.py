"""Run a job from the command line: ``python -m pricecrate --help``."""

from pricecrate.cli import main

if __name__ == "__main__":
    main()
