import sys

from nextshelf.cli import main

sys.exit(main())
