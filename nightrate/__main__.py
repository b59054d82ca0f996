import sys

from nightrate.cli import main

sys.exit(main())
