"""DataFrame-to-DataFrame operators. They do not read tables directly."""
