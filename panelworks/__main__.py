import sys

from panelworks.cli import main

sys.exit(main())
