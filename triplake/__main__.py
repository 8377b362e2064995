from triplake.cli import main

raise SystemExit(main())
