"""Jobs that build, validate and write demand tables from raw trip files."""
