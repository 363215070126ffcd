"""Batch replay of client operations over all commands: submit, monitor, check status and kill."""
