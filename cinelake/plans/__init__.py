"""The lake's jobs and reports, each a composition of DataFrame operators."""
