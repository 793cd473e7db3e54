"""Entry point for ``python -m paywarden`` and for ``spark-submit``."""

from paywarden.cli import main

if __name__ == "__main__":
    main()
