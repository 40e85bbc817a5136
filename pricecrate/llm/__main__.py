"""Run a corpus job from the command line: ``python -m pricecrate.llm --help``."""

from pricecrate.cli import main
from pricecrate.llm.jobs import build_parser

if __name__ == "__main__":
    main(parser=build_parser())
