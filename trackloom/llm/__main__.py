"""Run a corpus job from the command line."""

from trackloom.cli import main
from trackloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(topics={"Corpus jobs": JOBS})
