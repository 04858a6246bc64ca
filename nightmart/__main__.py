import sys

from nightmart.cli import main

sys.exit(main())
