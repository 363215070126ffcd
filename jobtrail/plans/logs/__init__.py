"""Log reports: assembly, archiving, search and failure analysis."""
