"""Entry point for `python -m tagtide.llm`."""

from tagtide.llm.cli import main

if __name__ == "__main__":
    main()
