import sys

from debitflow.cli import main

sys.exit(main())
