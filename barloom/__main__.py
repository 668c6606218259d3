import sys

from barloom.cli import main

sys.exit(main())
