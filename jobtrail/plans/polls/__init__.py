"""Status poll reports: job history and server health."""
