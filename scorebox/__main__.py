"""Entry point for ``python -m scorebox`` and ``spark-submit``."""

import logging
import sys

from scorebox.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scorebox").setLevel(logging.INFO)
    sys.exit(main())
