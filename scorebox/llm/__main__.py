"""Entry point for ``python -m scorebox.llm``, the corpus preparation CLI."""

from scorebox.llm.cli import main

if __name__ == "__main__":
    main()
