"""Entry point for ``python -m cabstand`` and ``spark-submit``."""

import sys

from cabstand.cli import main

sys.exit(main())
