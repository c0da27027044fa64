from casemill.cli import main

raise SystemExit(main())
