import sys

from filmlake.cli import main

sys.exit(main())
