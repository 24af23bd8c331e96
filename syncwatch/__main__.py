"""Entry point. Run a job with `python -m syncwatch`, or pass this file to `spark-submit`."""

import sys

from syncwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
