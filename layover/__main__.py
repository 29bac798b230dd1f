"""Entry point for ``python -m layover``; can also be passed to spark-submit."""

from layover.cli import main

if __name__ == "__main__":
    main()
