"""DataFrame -> DataFrame operators over interaction tables."""
