"""Entry point for corpus jobs: ``python -m labelmill.llm <job> ...``."""

from labelmill.llm.cli import main

if __name__ == "__main__":
    main()
