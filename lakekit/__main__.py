import sys

from lakekit.cli import main

sys.exit(main())
