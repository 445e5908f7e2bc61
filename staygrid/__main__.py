import sys

from staygrid.cli import main

sys.exit(main())
