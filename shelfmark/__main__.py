from shelfmark.cli import main

raise SystemExit(main())
