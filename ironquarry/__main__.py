import sys

from ironquarry.cli import main

sys.exit(main())
