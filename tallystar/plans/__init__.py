"""The warehouse jobs: dimensions, facts, marts, serving table, reports."""
