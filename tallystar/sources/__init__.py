"""Readers for landed inputs and connectors to external stores."""
