"""Jobs that wire tables to operators, and the stateful refresh plans."""
