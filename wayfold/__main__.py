import sys

from wayfold.cli import main

sys.exit(main())
